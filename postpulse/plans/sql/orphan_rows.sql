-- Product rows whose staging row is missing.
SELECT staging_tweet_id, topic, predicted_sentiment, created_at, processed_at FROM product_posts p
WHERE NOT EXISTS (SELECT 1 FROM staging_posts s WHERE s.tweet_id = p.staging_tweet_id)
