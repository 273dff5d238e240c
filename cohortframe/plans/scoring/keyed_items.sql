-- uses: keyed_answers, sheet_statuses
SELECT response_id, item, score_name, keyed_value, filled_value
FROM keyed_answers JOIN sheet_statuses USING (response_id, instrument)
WHERE status = 'ok' AND instrument <> 'ehi'
