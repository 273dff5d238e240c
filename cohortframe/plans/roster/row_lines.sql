-- Each row of row_cells as the line of its file.
-- uses: row_cells
SELECT table_name, participant_id, change_id, requested_at,
       array_to_string([coalesce(if(regexp_matches(c, '["\t\r\n]'), '"' || replace(c, '"', '""') || '"', c), 'n/a')
                        FOR c IN [participant_id] || list(written ORDER BY place)], chr(9)) AS line,
       bool_and(NOT is_integer OR cell IS NULL OR is_whole) AS typed_ok, count(cell) = 0 AS is_blank
FROM row_cells GROUP BY table_name, participant_id, row_key, change_id, requested_at
