-- uses: score_battery
SELECT response_id, participant_id, status, panas_s_na, panas_s_pa
FROM score_battery JOIN sheet_statuses USING (response_id) WHERE instrument = 'panas'
