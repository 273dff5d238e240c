-- uses: check_item_columns, named_cells, lab_orders, scoring_keys
WITH usable AS (
    SELECT *, if(instrument IN ('kss', 'cesd', 'ehi'), 'any', declared_order) AS item_order
    FROM named_cells JOIN instrument_items ON header = upper(item)
    JOIN check_item_columns USING (file_id, instrument) LEFT JOIN lab_orders USING (lab, instrument)
    WHERE status = 'complete'
    QUALIFY count(*) FILTER (number NOT BETWEEN low AND high) OVER (PARTITION BY file_id, instrument) = 0)
SELECT file_id, row_no, score_name, participant_id,
       CASE WHEN score_name = 'ehi_lq' THEN sum(if(item_no > 10, number, -number)) / nullif(sum(number), 0) * 100
            WHEN count(number) = count(*) THEN sum(if(is_reversed, low + high - number, number)) END AS score,
       CASE WHEN score_name <> 'ehi_lq' OR score IS NULL THEN NULL
            WHEN score >= 40 THEN 'r' WHEN score <= -40 THEN 'l' ELSE 'a' END AS handedness
FROM usable JOIN scoring_keys USING (instrument, item_order, item_no)
GROUP BY file_id, row_no, score_name, participant_id
