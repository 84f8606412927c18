-- Pending posts per topic plus a total row with a null topic.
SELECT topic, COUNT(*) AS pending, MIN(created_at) AS oldest FROM staging_posts
WHERE NOT moved_to_product AND created_at >= TIMESTAMP '2024-03-25 00:00:00'
GROUP BY ROLLUP (topic)
