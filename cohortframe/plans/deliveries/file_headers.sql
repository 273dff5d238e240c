-- The header names of the readable files.
-- uses: file_tokens
SELECT file_id, column_no, text AS column_name FROM file_tokens WHERE row_no = 0
