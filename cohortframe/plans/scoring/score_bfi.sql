-- uses: score_battery
SELECT response_id, participant_id, status, bfi_ext, bfi_agr, bfi_con, bfi_neg, bfi_ope
FROM score_battery JOIN sheet_statuses USING (response_id) WHERE instrument = 'bfi'
