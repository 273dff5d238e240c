-- uses: study_lines
WITH conflicts AS (
    SELECT table_name, participant_id, string_agg(column_name, ',' ORDER BY place) AS names
    FROM (SELECT table_name, participant_id, column_name, place FROM row_cells WHERE change_id IS NULL
          GROUP BY ALL HAVING count(DISTINCT written) > 1)
    GROUP BY ALL)
SELECT table_name, participant_id, count(*) AS n_rows, count(DISTINCT line) AS n_distinct,
       coalesce(names, '') AS conflicting_columns
FROM study_lines LEFT JOIN conflicts USING (table_name, participant_id)
WHERE participant_id IS NOT NULL GROUP BY ALL HAVING n_rows > 1
