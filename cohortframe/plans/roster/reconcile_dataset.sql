-- uses: reconcile_report
SELECT table_name, participant_id, line
FROM study_lines ANTI JOIN (FROM reconcile_report WHERE change_type = 'drop') USING (participant_id)
UNION ALL
SELECT table_name, participant_id,
       array_to_string([if(regexp_matches(c, '["\t\r\n]'), '"' || replace(c, '"', '""') || '"', c)
                        FOR c IN [participant_id] || list(if(cell IN (FROM missing_marks), 'n/a', cell)
                             ORDER BY place)],
                       chr(9))
FROM (SELECT *, CASE column_name WHEN 'species' THEN 'homo sapiens' WHEN 'replication' THEN 'unassigned'
                                 WHEN 'lab' THEN substr(participant_id, 5, 3) ELSE '' END AS cell
      FROM reconcile_report, study_columns WHERE change_type = 'add')
ANTI JOIN study_lines USING (table_name, participant_id)
GROUP BY table_name, participant_id
