-- uses: answers, missing_marks
SELECT response_id, item, export_id, lab, cell,
       CASE WHEN answer IS NULL THEN 'not_a_number' WHEN is_outside THEN 'out_of_range'
            WHEN answer % 1 <> 0 THEN 'fraction' END AS problem
FROM answers WHERE cell NOT IN (FROM missing_marks) AND problem IS NOT NULL
