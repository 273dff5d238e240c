-- The keyed answers of multi-item scores whose items are all in range, with the score's total.
-- uses: keyed_answers
SELECT *, sum(keyed_value) OVER sheet AS total FROM keyed_answers WHERE instrument NOT IN ('kss', 'ehi')
WINDOW sheet AS (PARTITION BY response_id, score_name)
QUALIFY bool_and(answer IS NOT NULL AND NOT is_outside) OVER sheet
