-- Violations per table, rule and column of the staging and product table rules.
WITH s AS (SELECT * FROM staging_posts), p AS (SELECT * FROM product_posts)
SELECT 'staging_posts' AS table_name, 'not_null' AS rule, c AS column_name, n AS violations FROM (
  SELECT 'tweet_id' AS c, COUNT(*) FILTER (WHERE tweet_id IS NULL) AS n FROM s UNION ALL
  SELECT 'topic', COUNT(*) FILTER (WHERE topic IS NULL) FROM s UNION ALL
  SELECT 'content', COUNT(*) FILTER (WHERE content IS NULL) FROM s UNION ALL
  SELECT 'crawl_at', COUNT(*) FILTER (WHERE crawl_at IS NULL) FROM s UNION ALL
  SELECT 'created_at', COUNT(*) FILTER (WHERE created_at IS NULL) FROM s UNION ALL
  SELECT 'updated_at', COUNT(*) FILTER (WHERE updated_at IS NULL) FROM s UNION ALL
  SELECT 'moved_to_product', COUNT(*) FILTER (WHERE moved_to_product IS NULL) FROM s UNION ALL
  SELECT 'processed_done', COUNT(*) FILTER (WHERE processed_done IS NULL) FROM s)
UNION ALL SELECT 'staging_posts', 'topic_length', 'topic', COUNT(*) FILTER (WHERE length(topic) > 255) FROM s
UNION ALL SELECT 'staging_posts', 'unique', 'tweet_id', COALESCE(SUM(n), 0) FROM (
  SELECT COUNT(*) AS n FROM s WHERE tweet_id IS NOT NULL GROUP BY tweet_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'product_posts', 'not_null', c, n FROM (
  SELECT 'staging_tweet_id' AS c, COUNT(*) FILTER (WHERE staging_tweet_id IS NULL) AS n FROM p UNION ALL
  SELECT 'topic', COUNT(*) FILTER (WHERE topic IS NULL) FROM p UNION ALL
  SELECT 'predicted_sentiment', COUNT(*) FILTER (WHERE predicted_sentiment IS NULL) FROM p UNION ALL
  SELECT 'updated_at', COUNT(*) FILTER (WHERE updated_at IS NULL) FROM p UNION ALL
  SELECT 'created_at', COUNT(*) FILTER (WHERE created_at IS NULL) FROM p UNION ALL
  SELECT 'processed_at', COUNT(*) FILTER (WHERE processed_at IS NULL) FROM p)
UNION ALL SELECT 'product_posts', 'topic_length', 'topic', COUNT(*) FILTER (WHERE length(topic) > 255) FROM p
UNION ALL SELECT 'product_posts', 'sentiment_range', 'predicted_sentiment',
  COUNT(*) FILTER (WHERE predicted_sentiment IS NOT NULL AND predicted_sentiment NOT IN (0, 1, 2)) FROM p
UNION ALL SELECT 'product_posts', 'unique', 'staging_tweet_id', COALESCE(SUM(n), 0) FROM (
  SELECT COUNT(*) AS n FROM p WHERE staging_tweet_id IS NOT NULL GROUP BY staging_tweet_id HAVING COUNT(*) > 1)
UNION ALL SELECT 'product_posts', 'references', 'staging_tweet_id', COUNT(*) FROM p
  WHERE staging_tweet_id IS NOT NULL AND staging_tweet_id NOT IN (SELECT tweet_id FROM s WHERE tweet_id IS NOT NULL)
