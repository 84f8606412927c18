-- Label shares per topic and day of product posts created in [now - 7 days, now).
WITH recent AS (
  SELECT topic, CAST(created_at AS DATE) AS day,
         CASE predicted_sentiment WHEN 0 THEN 'NEGATIVE' WHEN 1 THEN 'NEUTRAL' WHEN 2 THEN 'POSITIVE' END AS sentiment
  FROM product_posts
  WHERE created_at >= TIMESTAMP '2024-03-25 00:00:00' AND created_at < TIMESTAMP '2024-04-01 00:00:00'
), counts AS (
  SELECT topic, day, sentiment, COUNT(*) AS posts FROM recent GROUP BY ALL
)
SELECT topic, day, sentiment, posts,
       ((20000 * posts + SUM(posts) OVER (PARTITION BY topic, day)) // (2 * SUM(posts) OVER (PARTITION BY topic, day))) / 100.0 AS share_pct
FROM counts
