-- uses: sidecar_objects
SELECT path, if(is_plain, folder, NULL) AS participant_id, if(is_plain, label, NULL) AS task,
       CASE WHEN coalesce(doc, '') = '' THEN 'empty' WHEN text IS NULL THEN 'not_json'
            WHEN object IS NULL THEN 'not_object' ELSE 'ok' END AS status,
       len(list_distinct(json_keys(object)))::INT AS n_keys
FROM (SELECT *, regexp_extract(path, '^/(sub-[A-Za-z0-9]+)/', 1) AS folder,
             regexp_extract(path, '_task-([A-Za-z0-9]+)', 1) AS label,
             '' NOT IN (folder, label) AND path = format('/{0}/eeg/{0}_task-{1}_eeg.json', folder, label) AS is_plain
      FROM sidecar_objects)
