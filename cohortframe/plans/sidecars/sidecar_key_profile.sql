-- uses: json_members
SELECT key_name, json_type, count(*) AS n_sidecars, count(DISTINCT lab) AS n_labs,
       count(*) FILTER (text_value IN ('n/a', 'REQUIRED')) AS n_placeholders,
       min(number_value) AS min_number, max(number_value) AS max_number, key_no IS NOT NULL AS in_template
FROM json_members LEFT JOIN sidecar_template USING (key_name) WHERE origin = 'sidecar' GROUP BY ALL
