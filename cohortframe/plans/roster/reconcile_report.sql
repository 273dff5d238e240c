-- uses: listed_ids, list_subjects, study_lines
SELECT participant_id, change_type, count(*) FILTER (table_name = 'participants') AS n_roster_rows,
       count(*) FILTER (table_name <> 'participants') AS n_phenotype_rows
FROM (SELECT participant_id, 'drop' AS change_type FROM listed_ids ANTI JOIN list_subjects USING (participant_id)
      UNION ALL SELECT participant_id, 'add' FROM list_subjects ANTI JOIN listed_ids USING (participant_id))
LEFT JOIN study_lines USING (participant_id)
GROUP BY ALL
