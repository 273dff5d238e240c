-- uses: score_battery
SELECT response_id, participant_id, status, bis, bas_drive, bas_funseek, bas_rewardresponse
FROM score_battery JOIN sheet_statuses USING (response_id) WHERE instrument = 'bisbas'
