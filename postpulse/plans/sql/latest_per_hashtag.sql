-- The 20 newest distinct (trimmed text, created_at) posts per active tracked hashtag.
WITH canon AS (SELECT lower(hashtag) AS k, MIN(hashtag) AS hashtag FROM topic_tags WHERE active GROUP BY 1),
posts AS (
  SELECT regexp_replace(text, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS text,
         CASE WHEN regexp_matches(date_created, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(date_created, '%Y-%m-%d %H:%M:%S') END AS created_at,
         list_distinct(list_transform(regexp_extract_all(text, '(#[\p{L}\p{N}_]+)', 1), lambda x: lower(x))) AS tags
  FROM raw_posts WHERE text IS NOT NULL
), cands AS (
  SELECT DISTINCT c.hashtag, p.text, p.created_at FROM posts p, unnest(p.tags) AS u(k)
  JOIN canon c ON c.k = u.k WHERE p.created_at IS NOT NULL
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY hashtag ORDER BY created_at DESC, text) AS rank FROM cands
)
SELECT hashtag, CAST(rank AS INT) AS rank, text, created_at FROM ranked WHERE rank <= 20
