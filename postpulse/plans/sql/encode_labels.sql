-- Label indexes from one map over the kept corpus rows: the standard names when
-- every label is one, else the distinct labels as stored in code-point order.
WITH kept AS (
  SELECT row_id, sentiment FROM labelled_corpus
  WHERE NOT (sentiment IS NULL OR regexp_replace(sentiment, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '' OR upper(regexp_replace(sentiment, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'NAN')
), standard AS (
  SELECT bool_and(upper(sentiment) IN ('NEGATIVE', 'NEUTRAL', 'POSITIVE')) AS yes FROM kept
), vocab AS (
  SELECT sentiment, (ROW_NUMBER() OVER (ORDER BY sentiment) - 1)::INT AS idx
  FROM (SELECT DISTINCT sentiment FROM kept)
)
SELECT k.row_id,
       CASE WHEN (SELECT yes FROM standard)
            THEN CASE upper(k.sentiment) WHEN 'NEGATIVE' THEN 0 WHEN 'NEUTRAL' THEN 1 ELSE 2 END
            ELSE v.idx END AS label_index
FROM kept k JOIN vocab v ON v.sentiment = k.sentiment
