-- Compares all sheets of a lab with each other, which only a test can afford.
-- uses: answers, sheets
WITH filled AS (
    FROM answers QUALIFY count(answer) OVER (PARTITION BY response_id) >= 100),
pairs AS (
    SELECT a.response_id AS response_a, b.response_id AS response_b, a.lab,
           (count(*) FILTER (a.answer IS DISTINCT FROM b.answer))::INT AS n_different
    FROM filled a JOIN filled b ON a.lab = b.lab AND a.item = b.item AND a.response_id < b.response_id
    GROUP BY ALL HAVING n_different <= 3)
SELECT pairs.*, coalesce(a.person = b.person, false) AS same_participant
FROM pairs JOIN sheets a ON a.response_id = response_a JOIN sheets b ON b.response_id = response_b
