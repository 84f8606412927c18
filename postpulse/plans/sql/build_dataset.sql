-- Recent unpublished posts labelled by the word list and split 80/20 by class.
WITH recent AS (
  SELECT tweet_id AS id, content AS text, string_split(content, ' ') AS tok FROM staging_posts
  WHERE NOT moved_to_product AND created_at >= TIMESTAMP '2024-03-25 00:00:00'
), rows AS (
  SELECT id, text,
         CASE WHEN s > 0 THEN 'POSITIVE' WHEN s < 0 THEN 'NEGATIVE' ELSE 'NEUTRAL' END AS sentiment
  FROM (SELECT id, text, len(list_filter(tok, lambda x: x IN ('love', 'great')))
                         - len(list_filter(tok, lambda x: x IN ('hate', 'awful', 'bad'))) AS s FROM recent)
), tot AS (SELECT COUNT(*) AS n, COUNT(*) - CAST(ceil(COUNT(*) / 5.0) AS BIGINT) AS n_train FROM rows),
cls AS (SELECT sentiment, COUNT(*) AS k FROM rows GROUP BY sentiment),
q AS (
  SELECT sentiment, (tot.n_train * k) // tot.n AS base,
         ROW_NUMBER() OVER (ORDER BY (tot.n_train * k) % tot.n DESC, sentiment) AS pos,
         tot.n_train - SUM((tot.n_train * k) // tot.n) OVER () AS spare
  FROM cls, tot
), quota AS (SELECT sentiment, base + CASE WHEN pos <= spare THEN 1 ELSE 0 END AS train_rows FROM q),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY sentiment ORDER BY md5('42:' || CAST(id AS VARCHAR)), id) AS rk FROM rows
)
SELECT r.id, r.text, r.sentiment, CASE WHEN r.rk <= q.train_rows THEN 'train' ELSE 'test' END AS split
FROM ranked r JOIN quota q ON q.sentiment = r.sentiment
