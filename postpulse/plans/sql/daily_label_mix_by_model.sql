-- Share of each predicted label per version and day of successful items.
WITH lines AS (SELECT DISTINCT request_id, item_index, model_version, outcome, predicted_label, duration_s, logged_at
               FROM scoring_log WHERE outcome = 'success'),
c AS (SELECT model_version, CAST(logged_at AS DATE) AS day, predicted_label, COUNT(*) AS items FROM lines GROUP BY ALL)
SELECT model_version, day, predicted_label, items,
       ((20000 * items + SUM(items) OVER (PARTITION BY model_version, day))
        // (2 * SUM(items) OVER (PARTITION BY model_version, day))) / 100.0 AS share_pct
FROM c
