-- Each manifest row with its subject, the rule that its path matches and what follows from that.
WITH ruled AS (
    SELECT *, nullif(regexp_extract(path, '^/(sub-[^/]*)', 1), '') AS subject, regexp_extract(path, '[^/]*\z') AS name,
        CASE
        WHEN regexp_full_match(path,
            '/(README([.](md|rst|txt))?|CHANGES|LICENSE|dataset_description[.]json|participants[.](tsv|json))')
            THEN 'top'
        WHEN regexp_full_match(path,
            '/phenotype/[^/]+[.](tsv|json)') THEN 'phenotype'
        WHEN regexp_full_match(path,
            '(?s)/(code|derivatives|sourcedata|stimuli)/.+') THEN 'associated'
        WHEN regexp_full_match(path,
            replace('/task-@(_acq-@)?_(eeg[.]json|(channels|events)[.](tsv|json))', '@', '[A-Za-z0-9]+'))
            THEN 'inherited'
        WHEN regexp_full_match(path,
            replace('/sub-@/(ses-@/)?eeg/sub-@(_ses-@)?_task-@(_acq-@)?(_run-[0-9]+)?_' ||
            '(eeg[.](edf|bdf|vhdr|vmrk|eeg|set|fdt|json)|(channels|events)[.](tsv|json))', '@', '[A-Za-z0-9]+'))
            THEN 'recording'
        WHEN regexp_full_match(path,
            replace('/sub-@/(ses-@/)?eeg/sub-@(_ses-@)?(_acq-@)?(_space-@)?_' ||
            '(electrodes[.](tsv|json)|coordsystem[.]json)', '@', '[A-Za-z0-9]+')) THEN 'electrodes'
        WHEN regexp_full_match(path,
            replace('/sub-@/((ses-@/)?sub-@(_ses-@)?_scans|sub-@_sessions)[.](tsv|json)', '@', '[A-Za-z0-9]+'))
            THEN 'subject'
        END AS rule_name
    FROM file_manifest)
SELECT *, is_file AND NOT contains(path, '.DS_Store') AS is_checked,
       rule_name IS NOT NULL AND (subject IS NULL OR (subject = split_part(name, '_', 1)
           AND regexp_extract(path, '/ses-([^/]*)/', 1) = regexp_extract(name, '_ses-([^_]*)', 1))) AS is_legal,
       is_file AND is_legal AND rule_name = 'recording' AS is_recording,
       is_recording AND regexp_matches(path, '[.](edf|bdf|eeg|fdt)\z') AS is_signal,
       regexp_replace(path, '_[^_]*\z', '') AS stem, regexp_extract(path, '[^_]*\z') AS kind
FROM ruled
