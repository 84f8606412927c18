-- Training texts without the words via, today and says, rejoined with single spaces.
SELECT example_id,
       CASE WHEN text IS NOT NULL THEN array_to_string(list_filter(regexp_split_to_array(text, '[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'),
            lambda w: w <> '' AND lower(w) NOT IN ('via', 'today', 'says')), ' ') END AS text
FROM training_examples
