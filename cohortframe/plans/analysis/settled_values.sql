-- Per id and column, the one distinct valid value, as a number or a text.
-- uses: row_cells
SELECT participant_id, table_name, column_name, min(number) AS number, min(cell) FILTER (low IS NULL) AS text
FROM row_cells WHERE change_id IS NULL AND participant_id IS NOT NULL AND cell IS NOT NULL AND problem IS NULL
GROUP BY ALL HAVING count(DISTINCT row_cells.number) + count(DISTINCT cell) FILTER (low IS NULL) = 1
