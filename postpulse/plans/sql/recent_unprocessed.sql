-- Unmoved staging posts created at or after now - 7 days.
SELECT tweet_id, content FROM staging_posts
WHERE NOT moved_to_product AND created_at >= TIMESTAMP '2024-03-25 00:00:00'
