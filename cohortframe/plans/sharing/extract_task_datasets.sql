-- uses: reconcile_dataset, path_facts
WITH files AS (
    SELECT path, subject, rule_name, is_signal, regexp_extract('_' || name, '_task-([A-Za-z0-9]+)', 1) AS task
    FROM path_facts WHERE is_file AND is_legal),
members AS (SELECT DISTINCT task AS task_label, subject AS participant_id FROM files WHERE is_signal)
SELECT task_label, table_name AS artifact, participant_id, line AS entry
FROM members JOIN reconcile_dataset USING (participant_id)
UNION ALL
SELECT task_label, 'files', participant_id, path FROM members JOIN files ON subject = participant_id
WHERE task IN (task_label, '')
UNION ALL
SELECT task, 'files', NULL, path FROM files WHERE rule_name = 'inherited' AND task IN (SELECT task_label FROM members)
