-- Next staging state after copying product processing times to staging.
SELECT s.tweet_id, s.topic, s.content, s.crawl_at, s.created_at, s.predicted_sentiment,
       CASE WHEN p.id IS NOT NULL THEN TIMESTAMP '2024-04-01 00:00:00' ELSE s.updated_at END AS updated_at,
       CASE WHEN p.id IS NOT NULL THEN TRUE ELSE s.moved_to_product END AS moved_to_product,
       CASE WHEN p.id IS NOT NULL THEN p.p_at ELSE s.moved_at END AS moved_at,
       CASE WHEN p.id IS NOT NULL THEN TRUE ELSE s.processed_done END AS processed_done,
       CASE WHEN p.id IS NOT NULL THEN p.p_at ELSE s.processed_at END AS processed_at
FROM staging_posts s
LEFT JOIN (SELECT staging_tweet_id AS id, MAX(processed_at) AS p_at FROM product_posts GROUP BY 1) p
  ON p.id = s.tweet_id
