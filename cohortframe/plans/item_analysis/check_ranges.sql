-- uses: answers
SELECT export_id, instrument, count(answer) AS n_values, min(answer) AS min_value, max(answer) AS max_value,
       count(*) FILTER (is_outside) AS n_out_of_range, NOT bool_or(is_outside) AS ok
FROM answers JOIN (SELECT response_id FROM responses) USING (response_id)
GROUP BY ALL
