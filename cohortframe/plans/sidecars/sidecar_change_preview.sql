-- Two values are the same if they have the same leaves at the same places.
-- uses: sidecar_outcomes
WITH pairs AS (
    SELECT path, key_name, old.value AS old_value, new.value AS new_value
    FROM (FROM json_members WHERE origin = 'sidecar') AS old FULL JOIN merged_members AS new USING (path, key_name)),
leaves AS (
    SELECT v.path, key_name, side, node.fullkey,
           if(node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(node.atom AS DOUBLE)::VARCHAR,
              concat(node.type, node.atom)) AS leaf
    FROM (UNPIVOT (FROM pairs WHERE old_value <> new_value) ON old_value, new_value INTO NAME side VALUE text) AS v,
         json_tree(text) AS node),
changed AS (
    SELECT DISTINCT path, key_name, true AS is_changed FROM leaves
    GROUP BY path, key_name, fullkey, leaf HAVING count(DISTINCT side) = 1),
counts AS (
    SELECT path, 'accepted' AS outcome, (count(*) - count(old_value))::INT AS n_added,
           (count(*) - count(new_value))::INT AS n_dropped, count(is_changed)::INT AS n_changed,
           coalesce(string_agg(key_name, ',' ORDER BY key_name) FILTER (is_changed), '') AS changed_keys
    FROM pairs LEFT JOIN changed USING (path, key_name) GROUP BY path)
FROM sidecar_outcomes LEFT JOIN counts USING (path, outcome)
