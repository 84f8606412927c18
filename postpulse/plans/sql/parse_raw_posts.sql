-- Raw records typed to staging columns, with the first failing load rule.
WITH t AS (
  SELECT file_name, text, topic,
         regexp_replace(text, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS content,
         CASE WHEN regexp_matches(date_created, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(date_created, '%Y-%m-%d %H:%M:%S') END AS created_at,
         CASE WHEN regexp_matches(date_scrape, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(date_scrape, '%Y-%m-%d %H:%M:%S') END AS crawl_at
  FROM raw_posts
)
SELECT file_name, content, created_at, crawl_at, topic,
       CASE WHEN text IS NULL OR content = '' THEN 'null_text'
            WHEN created_at IS NULL THEN 'bad_created_at'
            WHEN crawl_at IS NULL THEN 'bad_crawl_at'
            WHEN length(topic) > 255 THEN 'long_topic' END AS error
FROM t
