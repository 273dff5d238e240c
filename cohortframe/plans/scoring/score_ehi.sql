-- uses: score_battery
SELECT response_id, participant_id, status, ehi_handedness, ehi_lq
FROM score_battery JOIN sheet_statuses USING (response_id) WHERE instrument = 'ehi'
