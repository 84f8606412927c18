-- Staging posts per Bangkok (UTC+7, no daylight saving) landing hour of crawl_at.
SELECT strftime(crawl_at + INTERVAL 7 HOUR, '%Y%m%d_%H') AS bucket, COUNT(*) AS posts,
       COUNT(DISTINCT topic) AS topics, MIN(crawl_at) AS first_crawl_at, MAX(crawl_at) AS last_crawl_at
FROM staging_posts GROUP BY 1
