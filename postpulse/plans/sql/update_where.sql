-- Staging rows after setting processed_done on topic = 'Heat Wave' and processed_done = false.
SELECT tweet_id, topic,
       CASE WHEN hit THEN TRUE ELSE processed_done END AS processed_done,
       CASE WHEN hit THEN TIMESTAMP '2024-04-01 00:00:00' ELSE updated_at END AS updated_at
FROM (SELECT *, COALESCE(topic = 'Heat Wave' AND processed_done = FALSE, FALSE) AS hit FROM staging_posts)
