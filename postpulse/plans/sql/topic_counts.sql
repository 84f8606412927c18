-- Records per file and topic, and distinct trimmed texts per file.
WITH r AS (SELECT file_name, topic, regexp_replace(text, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t
           FROM raw_posts WHERE text IS NOT NULL),
u AS (SELECT file_name, COUNT(DISTINCT t) AS file_unique FROM r GROUP BY file_name)
SELECT r.file_name, r.topic, COUNT(*) AS found, MAX(u.file_unique) AS file_unique
FROM r JOIN u ON u.file_name = r.file_name GROUP BY r.file_name, r.topic
