-- uses: score_battery
SELECT response_id, participant_id, status, kss
FROM score_battery JOIN sheet_statuses USING (response_id) WHERE instrument = 'kss'
