-- Share of each sentiment per topic in the last 7 days against the 7 days before.
WITH r AS (
  SELECT topic, CASE predicted_sentiment WHEN 0 THEN 'NEGATIVE' WHEN 1 THEN 'NEUTRAL' WHEN 2 THEN 'POSITIVE' END AS sentiment,
         created_at >= TIMESTAMP '2024-03-25 00:00:00' AS cur
  FROM product_posts
  WHERE created_at >= TIMESTAMP '2024-03-18 00:00:00' AND created_at < TIMESTAMP '2024-04-01 00:00:00'
), c AS (
  SELECT topic, sentiment, COUNT(*) FILTER (WHERE cur) AS current_posts, COUNT(*) FILTER (WHERE NOT cur) AS previous_posts
  FROM r GROUP BY ALL
), t AS (
  SELECT *, SUM(current_posts) OVER (PARTITION BY topic) AS ct, SUM(previous_posts) OVER (PARTITION BY topic) AS pt FROM c
), p AS (
  SELECT topic, sentiment, current_posts, previous_posts,
         CASE WHEN ct > 0 THEN ((20000 * current_posts + ct) // (2 * ct)) / 100.0 END AS current_pct,
         CASE WHEN pt > 0 THEN ((20000 * previous_posts + pt) // (2 * pt)) / 100.0 END AS previous_pct
  FROM t
)
SELECT *, current_pct - previous_pct AS change_pct FROM p
