-- Rows each table would lose per creation day, and product rows left without a parent.
WITH old_s AS (SELECT tweet_id, CAST(created_at AS DATE) AS day FROM staging_posts
               WHERE created_at < TIMESTAMP '2024-03-25 00:00:00'),
orph AS (SELECT o.day, COUNT(*) AS n FROM product_posts p JOIN old_s o ON o.tweet_id = p.staging_tweet_id
         WHERE p.created_at >= TIMESTAMP '2024-03-25 00:00:00' GROUP BY o.day)
SELECT 'staging_posts' AS table_name, s.day, COUNT(*) AS rows, COALESCE(MAX(orph.n), 0) AS orphaned_products
FROM old_s s LEFT JOIN orph ON orph.day = s.day GROUP BY s.day
UNION ALL
SELECT 'product_posts', CAST(created_at AS DATE), COUNT(*), 0 FROM product_posts
WHERE created_at < TIMESTAMP '2024-03-25 00:00:00' GROUP BY 2
