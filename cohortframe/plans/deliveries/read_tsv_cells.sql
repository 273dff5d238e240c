-- uses: file_headers, missing_marks
SELECT file_id, row_no, column_no, column_name, if(text IN (FROM missing_marks), NULL, text) AS cell
FROM (SELECT DISTINCT file_id, row_no FROM file_tokens WHERE row_no > 0)
JOIN file_headers USING (file_id) LEFT JOIN file_tokens USING (file_id, row_no, column_no)
