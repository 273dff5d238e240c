-- The counts alone: long names and labels are wording.
-- uses: row_cells
WITH entries AS (
    SELECT table_name, column_name,
           unnest(coalesce(codes, if(is_integer, generate_series(low, high)::VARCHAR[], ['valid']))
                  || ['missing', 'invalid']) AS entry
    FROM study_columns WHERE codes IS NOT NULL OR low IS NOT NULL),
cells AS (
    SELECT table_name, column_name, row_key,
           CASE WHEN cell IS NULL THEN 'missing' WHEN problem IS NOT NULL THEN 'invalid'
                WHEN column_name = 'ehi_lq' THEN 'valid' ELSE written END AS entry
    FROM row_cells WHERE change_id IS NULL)
SELECT table_name, column_name, entry, count(row_key) AS n_rows
FROM entries LEFT JOIN cells USING (table_name, column_name, entry)
GROUP BY ALL
