-- Rows per split and stored sentiment, with the split's size.
WITH c AS (SELECT split, sentiment, COUNT(*) AS n FROM training_examples GROUP BY ALL)
SELECT split, sentiment, n, SUM(n) OVER (PARTITION BY split) AS split_rows FROM c
