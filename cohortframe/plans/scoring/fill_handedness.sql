-- uses: analysis_table, wide_scores, sheets
WITH inventories AS (
    SELECT person AS participant_id, ehi_handedness AS measured FROM sheets JOIN wide_scores USING (response_id)
    WHERE kind = 'score' AND ehi_handedness IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY person ORDER BY submitted_at DESC NULLS LAST, response_id DESC) = 1)
SELECT participant_id, listed, measured, coalesce(measured, listed) AS handedness,
       CASE WHEN listed IS NULL THEN if(measured IS NULL, 'unknown', 'filled') WHEN measured IS NULL THEN 'kept'
            ELSE if(listed = measured, 'confirmed', 'corrected') END AS outcome
FROM (SELECT participant_id, handedness AS listed FROM analysis_table) LEFT JOIN inventories USING (participant_id)
