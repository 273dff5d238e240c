-- uses: check_item_columns, named_cells, lab_orders, scoring_keys
WITH orders AS (
    SELECT lab, instrument, declared_order FROM lab_orders WHERE lab NOT IN ('QBP', 'ZLH')
    UNION ALL
    SELECT unnest(['QBP', 'ZLH']), *
    FROM (VALUES ('bisbas', 'general'), ('bfi', ''), ('panas', 'en-1'),
                 ('stai_state', 'en-1'), ('stai_trait', 'en-1'))),
usable AS (
    SELECT *, if(instrument IN ('kss', 'cesd', 'ehi'), 'any', declared_order) AS item_order
    FROM named_cells JOIN instrument_items ON header = upper(item)
    JOIN check_item_columns USING (file_id, instrument) LEFT JOIN orders USING (lab, instrument)
    WHERE status = 'complete'
    QUALIFY count(*) FILTER (number NOT BETWEEN low AND high) OVER (PARTITION BY file_id, instrument) = 0),
filled AS (
    SELECT *, coalesce(if(is_reversed, low + high - number, number),
                       CASE WHEN instrument IN ('bfi', 'stai_state', 'stai_trait') THEN (low + high) / 2
                            WHEN instrument <> 'kss' THEN 0 END) AS value
    FROM usable JOIN scoring_keys USING (instrument, item_order, item_no)),
newest AS (
    SELECT participant_id, score_name, file_id, row_no,
           if(score_name = 'ehi_lq', sum(if(item_no > 10, value, -value)) / nullif(sum(value), 0) * 100,
              sum(value)) AS score
    FROM filled WHERE participant_id IS NOT NULL
    GROUP BY participant_id, score_name, received_at, file_id, row_no
    QUALIFY row_number() OVER (PARTITION BY participant_id, score_name
                               ORDER BY received_at DESC, file_id DESC, row_no DESC) = 1)
SELECT * EXCLUDE (score), if(score_name = 'ehi_lq' OR score = floor(score), score, NULL) AS number_value,
       NULL::VARCHAR AS text_value
FROM newest
UNION ALL
SELECT participant_id, 'ehi_handedness', file_id, row_no, NULL,
       CASE WHEN score >= 40 THEN 'r' WHEN score <= -40 THEN 'l' WHEN score IS NOT NULL THEN 'a' END
FROM newest WHERE score_name = 'ehi_lq'
