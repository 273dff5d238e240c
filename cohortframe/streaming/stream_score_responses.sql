-- uses: wide_scores, sheets
SELECT response_id, participant_id, wide_scores.* EXCLUDE (kind, response_id)
FROM sheets JOIN wide_scores USING (response_id) WHERE kind = 'own_score'
