-- One row per raw post, distinct lower-cased hashtag it carries, and active topic of that hashtag.
WITH tags AS (
  SELECT r.file_name, r.text, h.tag
  FROM (SELECT file_name, text, list_distinct(list_transform(regexp_extract_all(text, '(#[\p{L}\p{N}_]+)', 1), lambda x: lower(x))) AS tags,
               ROW_NUMBER() OVER () AS rid
        FROM raw_posts WHERE text IS NOT NULL) r,
       unnest(r.tags) AS h(tag)
)
SELECT t.file_name, t.text, a.hashtag, a.topic, a.topic_order
FROM tags t JOIN topic_tags a ON lower(a.hashtag) = t.tag AND a.active
