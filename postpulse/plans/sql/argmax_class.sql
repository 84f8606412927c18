-- Position of the largest logit (first on ties) and its label name.
SELECT score_id, model_version, example_id,
       list_position(logits, list_max(logits)) - 1 AS prediction,
       ['NEGATIVE', 'NEUTRAL', 'POSITIVE'][list_position(logits, list_max(logits))] AS label
FROM eval_scores
