-- One row per text of each valid request, one error row per rejected request.
WITH r AS (
  SELECT request_id, text, texts,
         text IS NOT NULL AND text <> '' AS has_text,
         texts IS NOT NULL AND len(texts) > 0 AS has_texts
  FROM predict_requests
), e AS (
  SELECT *, CASE WHEN has_text AND has_texts THEN 'both'
                 WHEN NOT has_text AND NOT has_texts THEN 'neither'
                 WHEN NOT has_text AND list_count(texts) < len(texts) THEN 'null_item' END AS error
  FROM r
)
SELECT request_id, 0 AS item_index, text, NULL AS error FROM e WHERE error IS NULL AND has_text
UNION ALL
SELECT request_id, CAST(i - 1 AS INT), texts[i], NULL FROM e, range(1, len(texts) + 1) t(i)
WHERE error IS NULL AND NOT has_text
UNION ALL
SELECT request_id, NULL, NULL, error FROM e WHERE error IS NOT NULL
