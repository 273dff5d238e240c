-- uses: row_lines
SELECT table_name, participant_id, line FROM row_lines
