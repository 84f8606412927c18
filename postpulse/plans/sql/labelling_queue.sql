SELECT 'staging' AS origin, tweet_id AS id, content AS text
FROM staging_posts
WHERE processed_done = false
UNION ALL
SELECT 'corpus', row_id, tweet
FROM labelled_corpus
WHERE tweet IS NOT NULL
  AND (sentiment IS NULL
       OR upper(regexp_replace(sentiment, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('', 'NAN'))
