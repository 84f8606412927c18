-- Training rows whose upper-cased label is not a sentiment name.
SELECT example_id, split, sentiment, CASE WHEN sentiment IS NULL THEN 'missing' ELSE 'unknown' END AS reason
FROM training_examples
WHERE sentiment IS NULL OR upper(sentiment) NOT IN ('NEGATIVE', 'NEUTRAL', 'POSITIVE')
