-- uses: score_battery
SELECT response_id, participant_id, status, stai_t_state
FROM score_battery JOIN sheet_statuses USING (response_id) WHERE instrument = 'stai_state'
