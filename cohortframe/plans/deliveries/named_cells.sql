-- The cells under each distinct header name, with the row's participant and the cell read as a number.
-- uses: read_tsv_cells
SELECT file_id, lab, file_name, received_at, row_no, column_name AS header, cell,
       max(cell) FILTER (column_name = 'participant_id') OVER (PARTITION BY file_id, row_no) AS participant_id,
       if(regexp_full_match(cell, '(?i) *[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?|inf|infinity) *'),
          try_cast(cell AS DOUBLE), NULL) AS number,
       if(abs(number) < 1e15 AND number = floor(number), try_cast(number AS BIGINT), NULL) AS whole
FROM (FROM read_tsv_cells QUALIFY column_no = min(column_no) OVER (PARTITION BY file_id, column_name))
JOIN tsv_files USING (file_id)
