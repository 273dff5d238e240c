-- uses: merged_members
SELECT path, dropped.key_name, lab, merged.key_name AS suggested_key,
       levenshtein(lower(regexp_replace(dropped.key_name, '[^A-Za-z0-9]', '', 'g')),
                   lower(regexp_replace(merged.key_name, '[^A-Za-z0-9]', '', 'g')))::INT AS n_edits,
       CASE WHEN dropped.text_value = 'REQUIRED' THEN 'nothing_to_rescue'
            WHEN merged.origin IN ('sidecar', 'default') AND merged.text_value = 'REQUIRED' THEN 'fills_required'
            WHEN merged.origin = 'default' THEN 'replaces_default' ELSE 'conflicts' END AS effect
FROM (FROM json_members ANTI JOIN sidecar_template USING (key_name) WHERE origin = 'sidecar') AS dropped
JOIN merged_members AS merged USING (path)
WHERE n_edits <= 2
QUALIFY row_number() OVER (PARTITION BY path, dropped.key_name ORDER BY n_edits, suggested_key) = 1
