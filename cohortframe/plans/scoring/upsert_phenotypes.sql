-- uses: build_phenotype_tables, settled_values
WITH fresh AS (
    SELECT participant_id, column_name, try_cast(value AS DOUBLE) AS number,
           if(column_name = 'ehi_handedness', value, NULL) AS text
    FROM (UNPIVOT (SELECT COLUMNS(* EXCLUDE (response_id, n_unstorable))::VARCHAR FROM build_phenotype_tables)
          ON COLUMNS(* EXCLUDE participant_id) INTO NAME column_name VALUE value)),
stored AS (FROM settled_values WHERE table_name <> 'participants')
SELECT participant_id, column_name AS score_name,
       coalesce(fresh.number, stored.number) AS number_value, coalesce(fresh.text, stored.text) AS text_value,
       CASE WHEN stored.column_name IS NULL THEN 'inserted' WHEN fresh.column_name IS NULL THEN 'kept'
            WHEN abs(fresh.number - stored.number) <= 1e-9 OR fresh.text = stored.text THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM fresh FULL JOIN stored USING (participant_id, column_name)
