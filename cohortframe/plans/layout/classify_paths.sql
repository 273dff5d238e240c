-- uses: path_facts
SELECT path, rule_name,
       CASE WHEN is_legal THEN 'legal' WHEN rule_name IS NULL THEN 'no_rule' ELSE 'label_mismatch' END AS verdict,
       subject,
       nullif(regexp_extract(labelled, '_ses-([^_]*)', 1), '') AS session_label,
       nullif(regexp_extract(labelled, '_task-([^_]*)', 1), '') AS task_label,
       nullif(regexp_extract(labelled, '_run-([^_]*)', 1), '') AS run_label,
       regexp_extract(labelled, '[^_]*\z') AS file_kind
FROM (SELECT *, if(is_legal AND subject IS NOT NULL, name, NULL) AS labelled FROM path_facts WHERE is_checked)
