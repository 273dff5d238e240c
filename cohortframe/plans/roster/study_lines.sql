-- The lines of the study tables as they are.
-- uses: row_lines
FROM row_lines WHERE change_id IS NULL
