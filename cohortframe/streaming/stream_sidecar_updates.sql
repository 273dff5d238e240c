-- uses: sidecar_outcomes
FROM sidecar_outcomes LEFT JOIN (
    SELECT path, count_if(origin = 'override')::INT AS n_overridden, count_if(origin = 'default')::INT AS n_defaulted,
           coalesce(string_agg(key_name, ',' ORDER BY key_name) FILTER (text_value = 'REQUIRED'), '') AS required_keys
    FROM merged_members GROUP BY path) USING (path)
