-- uses: study_lines, listed_ids
WITH counts AS (
    SELECT table_name, count(line) AS n_rows, count(line) - count(participant_id) AS n_rows_without_id,
           count(DISTINCT participant_id) FILTER (listed IS NULL) AS n_orphans,
           count(DISTINCT participant_id) FILTER (listed) AS n_present,
           count(DISTINCT participant_id) FILTER (listed AND NOT is_blank) AS n_scored
    FROM (SELECT DISTINCT table_name FROM study_columns WHERE table_name <> 'participants')
    LEFT JOIN study_lines USING (table_name)
    LEFT JOIN (SELECT *, true AS listed FROM listed_ids) USING (participant_id)
    GROUP BY ALL)
SELECT table_name, n_rows, n_rows_without_id, n_orphans, (SELECT count(*) FROM listed_ids) - n_present AS n_absent,
       n_present - n_scored AS n_blank, n_scored
FROM counts
