-- Rows, texts and labels of the train and test splits, and whether they agree.
WITH s(split) AS (VALUES ('train'), ('test')),
c AS (
  SELECT s.split, COUNT(e.example_id) AS rows, COUNT(e.text) AS texts, COUNT(e.sentiment) AS labels
  FROM s LEFT JOIN training_examples e ON e.split = s.split GROUP BY s.split
)
SELECT split, rows, texts, labels, rows > 0 AND texts = rows AND labels = rows AS ok FROM c
