-- uses: mistyped_files
WITH shapes AS (
    SELECT file_id, max(row_no) AS n_rows, max(column_no) AS n_columns, list(text) FILTER (row_no = 0) AS names
    FROM file_tokens GROUP BY ALL),
expectations AS (SELECT file_name, list(header) AS expected FROM study_columns GROUP BY ALL)
SELECT file_id,
       CASE WHEN names IS NULL THEN 'unreadable'
            WHEN expected IS NULL AND file_name <> 'sourcedata/questionnaires.tsv' THEN 'unknown_name'
            WHEN NOT list_contains(names, 'participant_id') THEN 'no_id_column'
            WHEN NOT list_has_all(names, expected) THEN 'lacks_columns'
            WHEN file_id IN (FROM mistyped_files) THEN 'not_whole' ELSE 'ok' END AS status,
       n_rows, n_columns
FROM tsv_files LEFT JOIN shapes USING (file_id) LEFT JOIN expectations USING (file_name)
