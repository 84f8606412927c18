-- Word-list label of each staging text: love/great against hate/awful/bad.
WITH t AS (SELECT tweet_id, content, string_split(content, ' ') AS tok FROM staging_posts),
s AS (SELECT tweet_id, content,
             len(list_filter(tok, lambda x: x IN ('love', 'great'))) - len(list_filter(tok, lambda x: x IN ('hate', 'awful', 'bad'))) AS score
      FROM t)
SELECT tweet_id, CASE WHEN content IS NULL THEN NULL WHEN score > 0 THEN 'POSITIVE' WHEN score < 0 THEN 'NEGATIVE' ELSE 'NEUTRAL' END AS label
FROM s
