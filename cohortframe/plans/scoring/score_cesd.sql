-- uses: score_battery
SELECT response_id, participant_id, status, ces_d
FROM score_battery JOIN sheet_statuses USING (response_id) WHERE instrument = 'cesd'
