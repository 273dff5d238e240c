-- uses: withdrawn_participants, study_lines, named_cells, file_headers
WITH loose_lines AS (
    SELECT file_id, unnest(string_split(body, chr(10))) AS line FROM tsv_files
    WHERE file_id NOT IN (SELECT file_id FROM file_headers WHERE column_name = 'participant_id')),
records AS (
    SELECT participant_id, 'study_table' AS source, table_name AS holder FROM study_lines
    UNION ALL SELECT participant_id, 'export', export_id::VARCHAR FROM responses
    UNION ALL SELECT cell, 'delivered_file', file_id::VARCHAR FROM named_cells WHERE header = 'participant_id'
    UNION ALL SELECT unnest(list_distinct(regexp_split_to_array(line, '[\t\r"\x{FEFF}]')
                                          || regexp_split_to_array(line, '[\t\r"\x{FEFF} ,;]'))),
                     'delivered_text', file_id::VARCHAR FROM loose_lines)
SELECT participant_id, source, holder, dropped_at, count(*) AS n_rows
FROM records JOIN withdrawn_participants USING (participant_id)
GROUP BY ALL
