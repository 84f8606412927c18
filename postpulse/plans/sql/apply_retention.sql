-- Rows of both tables kept by retention (created at or after 2024-03-25 00:00:00).
SELECT 'staging_posts' AS table_name, tweet_id AS id, created_at FROM staging_posts
WHERE created_at >= TIMESTAMP '2024-03-25 00:00:00'
UNION ALL
SELECT 'product_posts', staging_tweet_id, created_at FROM product_posts
WHERE created_at >= TIMESTAMP '2024-03-25 00:00:00'
