-- Every record (no cursor) with the greatest file name as the next cursor.
SELECT file_name, text, date_created, date_scrape, topic,
       (SELECT MAX(file_name) FROM raw_posts) AS next_cursor
FROM raw_posts
