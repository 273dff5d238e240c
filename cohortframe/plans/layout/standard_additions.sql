-- The offered files whose names have a standard form, each rule being spelled out as one pattern per form.
WITH tails AS (
    SELECT datatype, required,
           array_to_string([format('({}-({})_)?', key,
               CASE WHEN key IN ('run', 'echo', 'flip', 'inv', 'split', 'chunk') THEN '[0-9]+'
                    WHEN key = 'mt' THEN 'on|off' WHEN key = 'part' THEN 'mag|phase|real|imag' ELSE '@' END)
               FOR key IN entities], '') || format('({})', array_to_string(suffixes, '|')) AS stem,
           replace(replace(array_to_string(extensions, '|'), '.', '[.]'), '/', '/.+') AS in_place,
           replace(nullif(array_to_string(inherited, '|'), ''), '.', '[.]') AS above
    FROM layout_rules),
forms AS (
    SELECT format('/sub-@/(ses-@/)?{}/sub-@(_ses-@)?_{}({})', datatype, stem, in_place) AS form, required FROM tails
    UNION ALL SELECT format('/(sub-@/(ses-@/)?sub-@(_ses-@)?_)?{}({})', stem, above), [] FROM tails
    UNION ALL SELECT unnest([
        '/(README([.](md|rst|txt))?|CHANGES|LICENSE|CITATION[.]cff)',
        '/((participants|samples|phenotype/[^/]+)[.](tsv|json)|(code|derivatives|sourcedata|stimuli)/.+)',
        '/(dataset_description|genetic_info|scans|sessions)[.]json',
        '/sub-@/((ses-@/)?sub-@(_ses-@)?_scans|sub-@_sessions)[.](tsv|json)']), []),
patterns AS (
    SELECT required, '(?s)' || replace(string_agg(form, '|'), '@', '[A-Za-z0-9]+') AS pattern FROM forms GROUP BY ALL),
files AS (
    SELECT path, regexp_extract(path, '^/(sub-[^/]*/(ses-[^/]*/)?)?', 1) AS folders,
           regexp_extract(path, '^/sub-[^/]*/(?:[^/]*/)*?(sub-[^/]*)', 1) AS name
    FROM modality_manifest WHERE is_file AND NOT contains(path, '.DS_Store'))
SELECT DISTINCT path FROM files JOIN patterns ON regexp_full_match(path, pattern)
WHERE replace(folders, '/', '_') = regexp_extract(name, '^sub-[^_]*_(ses-[^_]*_)?')
  AND len([need FOR need IN required IF NOT regexp_matches(name, '_' || need || '[-_]')]) = 0
