-- Per response and instrument, its status when judged alone and when judged with its export.
-- uses: answers, scoring_keys
SELECT response_id, instrument,
       CASE WHEN bool_or(is_outside) THEN 'out_of_range'
            WHEN count(score_name) = 0 THEN 'unsupported_order' ELSE 'ok' END AS own_status,
       if(bool_or(bool_or(is_outside)) OVER (PARTITION BY export_id, instrument), 'out_of_range', own_status) AS status
FROM answers LEFT JOIN scoring_keys USING (instrument, item_order, item_no)
GROUP BY response_id, export_id, instrument
