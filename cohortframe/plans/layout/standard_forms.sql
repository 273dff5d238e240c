-- Each checked path of both manifests with the parts of its name, whether a rule suits it, and its verdict.
WITH paths AS (
    SELECT path FROM file_manifest WHERE is_file UNION SELECT path FROM modality_manifest WHERE is_file),
parts AS (
    SELECT path, unnest(regexp_extract(path,
        replace('(?s)^(?:(/sub-@(?:/ses-@)?)(?:/(@))?/(sub-@(?:_ses-@)?)_|/)((?:@-@_)*)(@)((?:[.]@)*)(/.+)?\z',
                '@', '[A-Za-z0-9]+'),
        ['above', 'datatype', 'labels', 'tail', 'suffix', 'ending', 'inside']))
    FROM paths WHERE NOT contains(path, '.DS_Store')),
tails AS (
    SELECT *, ending || left(inside, 1) AS extension, regexp_extract_all(tail, '[^_]+') AS own,
           regexp_extract_all(tail, '([^_]+)-', 1) AS own_keys
    FROM parts),
suited AS (
    SELECT DISTINCT path, true AS is_suited
    FROM tails t JOIN (SELECT *, unnest(suffixes) AS suffix FROM layout_rules) r USING (suffix)
    WHERE [k FOR k IN entities IF list_contains(own_keys, k)] = own_keys
      AND len([e FOR e IN own IF regexp_matches(e, '^(run|echo|flip|inv|split|chunk|mt|part)-')
               AND NOT regexp_full_match(
                   e, '(run|echo|flip|inv|split|chunk)-[0-9]+|mt-(on|off)|part-(mag|phase|real|imag)')]) = 0
      AND if(t.datatype = '', list_contains(inherited, extension),
             t.datatype = r.datatype AND list_contains(extensions, extension)
             AND len([n FOR n IN required IF NOT list_contains(own || own_keys, n)]) = 0))
SELECT *, CASE
    WHEN is_suited IS NULL AND NOT regexp_full_match(path, replace(
        '(?s)/(README([.](md|rst|txt))?|CHANGES|LICENSE|CITATION[.]cff|(code|derivatives|sourcedata|stimuli)/.+'
        || '|(participants|samples|phenotype/[^/]+)[.](tsv|json)'
        || '|(dataset_description|genetic_info|scans|sessions)[.]json'
        || '|sub-@/((ses-@/)?sub-@(_ses-@)?_scans|sub-@_sessions)[.](tsv|json))', '@', '[A-Za-z0-9]+')) THEN 'no_rule'
    WHEN replace(above[2:], '/', '_') = labels THEN 'legal' ELSE 'label_mismatch' END AS verdict
FROM tails LEFT JOIN suited USING (path)
