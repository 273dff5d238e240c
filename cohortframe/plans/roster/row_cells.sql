-- The cells of all study rows and, with a change_id, of the rows that add requests would append.
-- uses: study_columns, missing_marks
WITH existing AS (
    FROM (SELECT row_number() OVER () AS row_key, *
          FROM (SELECT 'participants' AS table_name, * FROM participants
                UNION ALL BY NAME FROM phenotypes WHERE table_name <> 'participants'))
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (row_key, table_name, participant_id))))),
requested AS (
    SELECT change_id, requested_at, participant_id, table_name, column_name,
           [entry.text FOR entry IN cells IF entry.name = column_name][-1] AS raw
    FROM (SELECT DISTINCT * FROM roster_changes WHERE change_type = 'add'), study_columns)
SELECT * REPLACE (if(participant_id IN (FROM missing_marks), NULL, participant_id) AS participant_id),
       if(regexp_full_match(raw, '(?i) *[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?|inf|infinity) *')
          AND low IS NOT NULL, try_cast(raw AS DOUBLE), NULL) AS number,
       coalesce(abs(number) < 1e15 AND number = floor(number), false) AS is_whole,
       if(is_integer AND is_whole, try_cast(number AS BIGINT)::VARCHAR, cell) AS written,
       CASE WHEN cell IS NULL THEN NULL
            WHEN codes IS NOT NULL THEN if(list_contains(codes, cell), NULL, 'unknown_code')
            WHEN low IS NULL THEN NULL WHEN number IS NULL THEN 'not_a_number'
            WHEN number NOT BETWEEN low AND high THEN 'out_of_range'
            WHEN is_integer AND NOT is_whole THEN 'not_whole' END AS problem
FROM (SELECT *, if(raw IN (FROM missing_marks), NULL, raw) AS cell
     FROM (FROM existing UNION ALL BY NAME FROM requested))
JOIN study_columns USING (table_name, column_name)
