-- uses: json_members
SELECT path, key_name, json_type FROM json_members ANTI JOIN sidecar_template USING (key_name) WHERE origin = 'sidecar'
