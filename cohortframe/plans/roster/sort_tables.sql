-- uses: study_lines
SELECT table_name, row_number() OVER (PARTITION BY table_name ORDER BY participant_id NULLS LAST, line) AS line_no,
       participant_id, line, typed_ok
FROM study_lines
