-- uses: sheet_statuses, sheets
SELECT export_id, instrument, count(*) FILTER (is_bad) AS n_bad_sheets, count(*) AS n_sheets,
       first(response_id ORDER BY received_at, response_id) FILTER (is_bad) AS first_bad_response_id,
       min(received_at) FILTER (is_bad) AS first_bad_at
FROM sheets JOIN (SELECT *, own_status = 'out_of_range' AS is_bad FROM sheet_statuses) USING (response_id)
GROUP BY ALL HAVING n_bad_sheets > 0
