-- The listed participants' settled numeric scores, one per row.
-- uses: analysis_table
SELECT participant_id, lab, replication, sex, age, column_name AS score_name, number AS score
FROM analysis_table JOIN settled_values USING (participant_id) WHERE table_name <> 'participants' AND number IS NOT NULL
