-- Corpus tweets with the strict training cleaner applied (no stopwords); null stays null.
-- Unicode lower case maps U+0130 to i plus U+0307 (full case mapping), as Spark does. A digit
-- run not touching a word character is a maximal word-character run made of digits only.
WITH a AS (
  SELECT row_id, tweet,
         regexp_replace(regexp_replace(regexp_replace(
           regexp_replace(lower(replace(tweet, 'İ', 'i' || chr(775))),
             '[\x{2600}-\x{27BF}\x{1F1E6}-\x{1F1FF}\x{1F300}-\x{1F64F}\x{1F680}-\x{1FAFF}]+', '', 'g'),
           'https?://[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|www\.[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g'),
           '[\x{FE0E}\x{FE0F}\x{200D}]', '', 'g'),
           '#[\p{L}\p{N}_]+', '', 'g') AS s
  FROM labelled_corpus
), b AS (
  SELECT row_id, tweet, regexp_replace(s, '@[\p{L}\p{N}_]+', '', 'g') AS s FROM a
), c AS (
  SELECT row_id, tweet,
         array_to_string(list_filter(regexp_extract_all(s, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+'),
                                     lambda r: NOT regexp_full_match(r, '\p{Nd}+')), '') AS s
  FROM b
)
SELECT row_id,
       CASE WHEN tweet IS NOT NULL THEN
         regexp_replace(regexp_replace(
           regexp_replace(
             regexp_replace(regexp_replace(translate(s, chr(13) || chr(10), '  '), '[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'),
                            '[!-/:-@\[-\x60{-~]', '', 'g'),
             '[\p{C}\p{P}\p{S}]', '', 'g'),
           '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g'), '[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS clean
FROM c
