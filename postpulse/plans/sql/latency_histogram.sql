-- Cumulative request-duration buckets per version, with count and sum.
WITH obs AS (SELECT request_id, model_version, MAX(duration_s) AS d FROM scoring_log GROUP BY ALL),
b(le) AS (VALUES (0.005), (0.01), (0.025), (0.05), (0.075), (0.1), (0.25), (0.5), (0.75), (1.0),
                 (2.5), (5.0), (7.5), (10.0), ('Infinity'::DOUBLE)),
v AS (SELECT model_version, COUNT(*) AS count, SUM(d) AS sum FROM obs GROUP BY ALL)
SELECT v.model_version, b.le::DOUBLE AS le,
       (SELECT COUNT(*) FROM obs o WHERE o.model_version = v.model_version AND o.d <= b.le) AS cumulative,
       v.count, v.sum
FROM v, b
