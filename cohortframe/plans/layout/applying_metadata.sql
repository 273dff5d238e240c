-- What resolve_inherited_metadata gives for a study that has layout rules of its own, by testing all pairs.
-- uses: standard_forms
WITH named AS (
    SELECT DISTINCT left(path, length(path) - length(inside)) AS path, datatype, suffix, extension, own,
           above || if(datatype = '', '/', '/' || datatype || '/') AS folder,
           extension IN ('.json', '.bval', '.bvec') AS is_metadata
    FROM standard_forms WHERE is_suited AND verdict = 'legal'),
data AS (FROM named WHERE NOT is_metadata AND datatype != ''),
pairs AS (
    SELECT d.path AS data_path, m.path AS metadata_path, m.extension,
           (dense_rank() OVER (PARTITION BY d.path, m.extension ORDER BY length(m.folder) DESC))::INT AS precedence,
           count(*) OVER (PARTITION BY d.path, m.extension, m.folder) > 1 AS is_ambiguous
    FROM data d JOIN named m USING (suffix)
    WHERE m.is_metadata AND starts_with(d.folder, m.folder) AND list_has_all(d.own, m.own))
FROM (SELECT path AS data_path FROM data) LEFT JOIN pairs USING (data_path)
