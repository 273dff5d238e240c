-- The last value of each top-level key of the well-formed sidecars, the usable overrides and the template's defaults.
-- uses: sidecar_objects
WITH members AS (
    SELECT 'sidecar' AS origin, s.path, s.lab, member.key AS key_name, coalesce(member.value, 'null') AS value
    FROM sidecar_objects s, json_each(object) AS member
    QUALIFY row_number() OVER (PARTITION BY s.path, member.key ORDER BY member.id DESC) = 1
    UNION ALL BY NAME
    SELECT 'override' AS origin, format('/{0}/eeg/{0}_task-{1}_eeg.json', participant_id, task) AS path, key_name,
           try_cast(text AS JSON) AS value, override_id
    FROM sidecar_overrides JOIN strict_json ON text = value_json
    QUALIFY row_number() OVER (PARTITION BY path, key_name ORDER BY issued_at DESC, override_id DESC) = 1
    UNION ALL BY NAME
    SELECT 'default' AS origin, key_name, to_json(default_text) AS value FROM sidecar_template)
SELECT *, CASE json_type(value) WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
               WHEN 'DOUBLE' THEN 'number' ELSE lower(json_type(value)) END AS json_type,
       if(json_type IN ('string', 'boolean'), value ->> '$', NULL) AS text_value,
       if(json_type = 'number', try_cast(value ->> '$' AS DOUBLE), NULL) AS number_value
FROM members
