-- uses: sheet_scores, sheets
SELECT participant_id, score_name, own_score AS score, response_id, submitted_at
FROM sheets JOIN sheet_scores USING (response_id) WHERE person IS NOT NULL AND own_score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY person, score_name ORDER BY submitted_at DESC NULLS LAST, response_id DESC) = 1
