-- Rows dropped and kept, distinct raw labels and classes, and the top class.
WITH t AS (
  SELECT sentiment, upper(regexp_replace(sentiment, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS cls,
         sentiment IS NULL OR regexp_replace(sentiment, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '' OR upper(regexp_replace(sentiment, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'NAN' AS missing
  FROM labelled_corpus
), top AS (
  SELECT cls FROM t WHERE NOT missing GROUP BY cls ORDER BY COUNT(*) DESC, cls LIMIT 1
)
SELECT COUNT(*) AS total, COUNT(*) FILTER (WHERE missing) AS dropped, COUNT(*) FILTER (WHERE NOT missing) AS kept,
       COUNT(DISTINCT sentiment) FILTER (WHERE NOT missing) AS raw_labels,
       COUNT(DISTINCT cls) FILTER (WHERE NOT missing) AS classes, (SELECT cls FROM top) AS top_class
FROM t
