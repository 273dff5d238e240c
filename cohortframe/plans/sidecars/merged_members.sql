-- The resulting value of each template key in each well-formed sidecar.
-- uses: json_members
FROM (SELECT * EXCLUDE lab FROM json_members WHERE origin <> 'default'
      UNION ALL BY NAME
      SELECT * EXCLUDE lab REPLACE ('alias' AS origin, 'InstitutionName' AS key_name) FROM json_members
      WHERE origin = 'sidecar' AND key_name = 'RecordingInstitution'
      UNION ALL BY NAME
      SELECT m.* EXCLUDE lab REPLACE (s.path AS path) FROM json_members m, sidecars s WHERE origin = 'default')
SEMI JOIN sidecar_template USING (key_name)
SEMI JOIN (FROM sidecar_objects WHERE object IS NOT NULL) USING (path)
QUALIFY row_number() OVER (
    PARTITION BY path, key_name ORDER BY list_position(['override', 'alias', 'sidecar', 'default'], origin)) = 1
