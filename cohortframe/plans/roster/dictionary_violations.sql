-- uses: row_cells
SELECT table_name, column_name, cell, problem, count(*) AS n_rows, min(participant_id) AS first_participant_id
FROM row_cells WHERE change_id IS NULL AND problem IS NOT NULL GROUP BY ALL
