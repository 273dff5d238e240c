-- uses: study_lines
SELECT table_name, participant_id, line
FROM study_lines ANTI JOIN (FROM roster_changes WHERE change_type = 'drop') USING (participant_id)
