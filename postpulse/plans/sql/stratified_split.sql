-- Exact stratified 80/20 split: floor quotas, spare rows to the largest remainders.
WITH rows AS (
  SELECT row_id, upper(regexp_replace(sentiment, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS label FROM labelled_corpus
  WHERE upper(regexp_replace(sentiment, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('NEGATIVE', 'NEUTRAL', 'POSITIVE')
), tot AS (SELECT COUNT(*) AS n, COUNT(*) - CAST(ceil(COUNT(*) / 5.0) AS BIGINT) AS n_train FROM rows),
cls AS (
  SELECT label, COUNT(*) AS k FROM rows GROUP BY label
), q AS (
  SELECT label, (tot.n_train * k) // tot.n AS base, (tot.n_train * k) % tot.n AS rem,
         ROW_NUMBER() OVER (ORDER BY (tot.n_train * k) % tot.n DESC, label) AS pos,
         tot.n_train - SUM((tot.n_train * k) // tot.n) OVER () AS spare
  FROM cls, tot
), quota AS (SELECT label, base + CASE WHEN pos <= spare THEN 1 ELSE 0 END AS train_rows FROM q),
ranked AS (
  SELECT row_id, label, ROW_NUMBER() OVER (PARTITION BY label ORDER BY md5('42:' || CAST(row_id AS VARCHAR)), row_id) AS rk
  FROM rows
)
SELECT r.row_id, r.label, CASE WHEN r.rk <= q.train_rows THEN 'train' ELSE 'test' END AS split
FROM ranked r JOIN quota q ON q.label = r.label
