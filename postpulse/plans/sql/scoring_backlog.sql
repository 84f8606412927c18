-- Unpublished staging posts per topic and whole days of age at 2024-04-01 00:00:00.
SELECT topic, CAST(floor(epoch_us(TIMESTAMP '2024-04-01 00:00:00' - created_at) / 86400000000) AS INT) AS age_days,
       COUNT(*) AS posts, MIN(created_at) AS oldest
FROM staging_posts s
WHERE NOT EXISTS (SELECT 1 FROM product_posts p WHERE p.staging_tweet_id = s.tweet_id)
GROUP BY ALL
