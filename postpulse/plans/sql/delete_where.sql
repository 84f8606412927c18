-- Staging rows left after deleting topic = 'Cup Final' and moved_to_product = true.
SELECT tweet_id, topic, moved_to_product FROM staging_posts
WHERE NOT COALESCE(topic = 'Cup Final' AND moved_to_product = TRUE, FALSE)
