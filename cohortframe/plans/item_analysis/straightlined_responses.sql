-- uses: answers, sheets
WITH runs AS (
    SELECT *, count(*) OVER (PARTITION BY response_id, instrument) AS n_items,
           item_no - row_number() OVER (PARTITION BY response_id, instrument, answer ORDER BY item_no) AS run
    FROM answers WHERE instrument NOT IN ('kss', 'ehi'))
SELECT response_id, instrument, participant_id, count(*)::INT AS run_length, min(item_no)::INT AS first_item, answer
FROM runs JOIN sheets USING (response_id) WHERE answer IS NOT NULL
GROUP BY response_id, instrument, participant_id, answer, run, n_items HAVING 4 * count(*) >= 3 * n_items
