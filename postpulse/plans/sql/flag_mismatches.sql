-- Staging rows whose flags or times disagree with the product table, with sorted problem codes.
WITH p AS (SELECT staging_tweet_id AS id, MAX(processed_at) AS p_at FROM product_posts GROUP BY 1),
j AS (
  SELECT s.tweet_id, s.topic, p.id IS NOT NULL AS published, COALESCE(s.moved_to_product, FALSE) AS moved,
         COALESCE(s.processed_done, FALSE) AS done, s.processed_at, p.p_at
  FROM staging_posts s LEFT JOIN p ON p.id = s.tweet_id
), codes AS (
  SELECT tweet_id, topic, list_sort(list_filter([
      CASE WHEN moved AND NOT published THEN 'moved_without_product' END,
      CASE WHEN published AND NOT moved THEN 'published_not_moved' END,
      CASE WHEN published AND NOT done THEN 'processed_not_done' END,
      CASE WHEN published AND (processed_at IS NULL OR processed_at IS DISTINCT FROM p_at) THEN 'time_mismatch' END,
      CASE WHEN done AND processed_at IS NULL THEN 'done_without_time' END], lambda x: x IS NOT NULL)) AS problem
  FROM j
)
SELECT tweet_id, topic, problem FROM codes WHERE len(problem) > 0
