-- Staging rows with no product row.
SELECT tweet_id, topic, content, created_at, moved_to_product FROM staging_posts s
WHERE NOT EXISTS (SELECT 1 FROM product_posts p WHERE p.staging_tweet_id = s.tweet_id)
