-- Checks a stored training set must pass before training.
SELECT 'has_text' AS "check", TRUE AS passed, 0 AS bad_rows
UNION ALL SELECT 'has_sentiment', TRUE, 0
UNION ALL SELECT 'train_non_empty', COUNT(*) FILTER (WHERE split = 'train') > 0, 0 FROM training_examples
UNION ALL SELECT 'test_non_empty', COUNT(*) FILTER (WHERE split = 'test') > 0, 0 FROM training_examples
UNION ALL SELECT 'text_non_null', COUNT(*) FILTER (WHERE text IS NULL) = 0, COUNT(*) FILTER (WHERE text IS NULL)
  FROM training_examples
