-- uses: file_headers, instrument_items
SELECT files.file_id, instrument, count(column_name)::INT AS n_present,
       CASE n_present WHEN count(*) THEN 'complete' WHEN 0 THEN 'absent' ELSE 'partial' END AS status,
       if(status = 'partial', string_agg(upper(item), ',' ORDER BY item_no) FILTER (column_name IS NULL), NULL)
           AS absent_columns
FROM (FROM tsv_files SEMI JOIN file_headers USING (file_id) WHERE file_name = 'sourcedata/questionnaires.tsv') AS files
JOIN instrument_items ON true
LEFT JOIN (SELECT DISTINCT file_id, column_name FROM file_headers) AS names
       ON names.file_id = files.file_id AND column_name = upper(item)
GROUP BY files.file_id, instrument
