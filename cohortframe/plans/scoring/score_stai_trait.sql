-- uses: score_battery
SELECT response_id, participant_id, status, stai_t_trait
FROM score_battery JOIN sheet_statuses USING (response_id) WHERE instrument = 'stai_trait'
