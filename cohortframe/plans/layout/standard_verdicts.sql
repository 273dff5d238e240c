-- What validate_layout_full_standard gives for a study that has layout rules of its own.
-- uses: standard_forms
SELECT path, if(is_suited AND verdict = 'legal', nullif(datatype, ''), NULL) AS datatype,
       if(is_suited AND verdict = 'legal', suffix, NULL) AS suffix, verdict
FROM standard_forms
