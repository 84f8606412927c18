-- Next staging state after marking published ids as moved.
SELECT s.tweet_id, s.topic, s.content, s.crawl_at, s.created_at, s.predicted_sentiment,
       CASE WHEN hit THEN TIMESTAMP '2024-04-01 00:00:00' ELSE s.updated_at END AS updated_at,
       CASE WHEN hit THEN TRUE ELSE s.moved_to_product END AS moved_to_product,
       s.moved_at, s.processed_done, s.processed_at
FROM (SELECT *, tweet_id IN (SELECT staging_tweet_id FROM product_posts) AS hit FROM staging_posts) s
