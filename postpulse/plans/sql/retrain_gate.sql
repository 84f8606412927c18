-- Retrain when the champion is missing, unscored, or below 0.85 accuracy.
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
, champ AS (SELECT MAX(model_version) AS v FROM model_versions WHERE alias = 'champion'),
acc AS (SELECT model_version, AVG(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy FROM pairs GROUP BY ALL)
SELECT champ.v AS champion_version, acc.accuracy,
       champ.v IS NULL OR acc.accuracy IS NULL OR acc.accuracy < 0.85 AS retrain
FROM champ LEFT JOIN acc ON acc.model_version = champ.v
