-- Challenger against champion by weighted F1 on the examples both scored.
WITH lab AS (
  SELECT example_id, CASE upper(regexp_replace(sentiment, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
    WHEN 'NEGATIVE' THEN 0 WHEN 'NEUTRAL' THEN 1 WHEN 'POSITIVE' THEN 2 END AS label
  FROM training_examples
), once AS (
  SELECT model_version, example_id, arg_min(logits, score_id) AS logits FROM eval_scores GROUP BY ALL
), pairs AS (
  SELECT o.model_version, o.example_id, l.label, list_position(o.logits, list_max(o.logits)) - 1 AS prediction, o.logits
  FROM once o JOIN lab l ON l.example_id = o.example_id WHERE l.label IS NOT NULL
)
, v AS (SELECT (SELECT model_version FROM model_versions WHERE alias = 'champion') AS champ,
              (SELECT model_version FROM model_versions WHERE alias = 'challenger') AS chall),
common AS (SELECT example_id FROM pairs, v WHERE model_version = v.champ
           INTERSECT SELECT example_id FROM pairs, v WHERE model_version = v.chall),
shared AS (SELECT p.* FROM pairs p, v WHERE p.example_id IN (SELECT example_id FROM common)
           AND p.model_version IN (v.champ, v.chall)),
cells AS (SELECT model_version, label, prediction, COUNT(*) AS n FROM shared GROUP BY ALL),
sup AS (SELECT model_version, label AS c, SUM(n) AS support, SUM(CASE WHEN label = prediction THEN n ELSE 0 END) AS tp
        FROM cells GROUP BY ALL),
pred AS (SELECT model_version, prediction AS c, SUM(n) AS predicted FROM cells GROUP BY ALL),
f AS (SELECT s.model_version, SUM(s.support * CASE WHEN COALESCE(p.predicted, 0) + s.support = 0 THEN 0.0
                                    ELSE 2.0 * s.tp / (COALESCE(p.predicted, 0) + s.support) END) / SUM(s.support) AS f1
      FROM sup s LEFT JOIN pred p ON p.model_version = s.model_version AND p.c = s.c GROUP BY s.model_version)
SELECT v.champ AS champion_version, v.chall AS challenger_version, 'f1' AS metric,
       a.f1 AS champion_value, b.f1 AS challenger_value, b.f1 - a.f1 AS gain, b.f1 > a.f1 AS promote
FROM v JOIN f a ON a.model_version = v.champ JOIN f b ON b.model_version = v.chall
