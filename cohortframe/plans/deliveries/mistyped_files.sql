-- The study table files with something else than a whole number in an integer column.
-- uses: named_cells, study_columns
SELECT DISTINCT file_id FROM named_cells JOIN study_columns USING (file_name, header)
WHERE is_integer AND cell IS NOT NULL AND whole IS NULL
