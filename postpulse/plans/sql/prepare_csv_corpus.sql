-- Strict-cleaned corpus rows with a tweet and a label, split 80/20 by md5('42:' || row_id), then row_id.
-- Unicode lower case maps U+0130 to i plus U+0307 (full case mapping), as Spark does.
WITH a AS (
  SELECT row_id, tweet, sentiment,
         regexp_replace(regexp_replace(regexp_replace(
           regexp_replace(lower(replace(tweet, 'İ', 'i' || chr(775))),
             '[\x{2600}-\x{27BF}\x{1F1E6}-\x{1F1FF}\x{1F300}-\x{1F64F}\x{1F680}-\x{1FAFF}]+', '', 'g'),
           'https?://[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|www\.[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g'),
           '[\x{FE0E}\x{FE0F}\x{200D}]', '', 'g'),
           '#[\p{L}\p{N}_]+', '', 'g') AS s
  FROM labelled_corpus WHERE tweet IS NOT NULL AND sentiment IS NOT NULL
), b AS (
  SELECT row_id, tweet, sentiment, regexp_replace(s, '@[\p{L}\p{N}_]+', '', 'g') AS s FROM a
), c AS (
  SELECT row_id, tweet, sentiment,
         array_to_string(list_filter(regexp_extract_all(s, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+'),
                                     lambda r: NOT regexp_full_match(r, '\p{Nd}+')), '') AS s
  FROM b
), cleaned AS (
SELECT row_id,
       CASE WHEN tweet IS NOT NULL THEN
         regexp_replace(regexp_replace(
           regexp_replace(
             regexp_replace(regexp_replace(translate(s, chr(13) || chr(10), '  '), '[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'),
                            '[!-/:-@\[-\x60{-~]', '', 'g'),
             '[\p{C}\p{P}\p{S}]', '', 'g'),
           '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g'), '[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS clean, sentiment
FROM c
)
, r AS (SELECT row_id, clean, sentiment,
               ROW_NUMBER() OVER (ORDER BY md5('42:' || CAST(row_id AS VARCHAR)), row_id) AS rk,
               COUNT(*) OVER () AS n FROM cleaned)
SELECT row_id AS id, clean AS text, sentiment,
       CASE WHEN rk <= n - CAST(ceil(n / 5.0) AS BIGINT) THEN 'train' ELSE 'test' END AS split
FROM r
