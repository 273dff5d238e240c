-- uses: mistyped_files
SELECT file_id, row_no, header AS column_name, substr(file_name, 11, length(file_name) - 14) AS table_name,
       participant_id, if(is_integer, whole, NULL) AS int_value, if(is_integer, NULL, cell) AS text_value
FROM named_cells LEFT JOIN study_columns USING (file_name, header)
WHERE regexp_full_match(file_name, 'phenotype/[^/]+[.]tsv') AND header <> 'participant_id'
  AND file_id IN (SELECT file_id FROM file_headers WHERE column_name = 'participant_id')
  AND file_id NOT IN (FROM mistyped_files)
