-- First record per landing file and trimmed text by topic order, date_created, date_scrape, topic, file.
WITH o AS (SELECT topic, MIN(topic_order) AS topic_order FROM topic_tags GROUP BY topic),
r AS (
  SELECT p.file_name, regexp_replace(p.text, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS text, p.topic, p.date_created, p.date_scrape,
         COALESCE(o.topic_order, 2147483647) AS ord
  FROM raw_posts p LEFT JOIN o ON o.topic = p.topic WHERE p.text IS NOT NULL
), k AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY file_name, text
            ORDER BY ord, date_created IS NULL, date_created, date_scrape, topic, file_name) AS rn FROM r
)
SELECT file_name, text, topic, date_created, date_scrape FROM k WHERE rn = 1
