-- uses: wide_scores
SELECT response_id, participant_id, wide_scores.* EXCLUDE (kind, response_id)
FROM responses JOIN wide_scores USING (response_id) WHERE kind = 'score'
