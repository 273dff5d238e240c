-- uses: path_facts, answers, sheets
WITH ratings AS (FROM answers JOIN sheets USING (response_id) WHERE item = 'kss' AND answer BETWEEN 1 AND 9)
SELECT path, subject AS participant_id, response_id, answer AS kss,
       (epoch_us(modified_at) - epoch_us(submitted_at)) // 1000000 AS seconds_before
FROM path_facts LEFT JOIN ratings
  ON ratings.participant_id = subject AND submitted_at BETWEEN modified_at - INTERVAL 24 HOUR AND modified_at
WHERE is_signal QUALIFY row_number() OVER (PARTITION BY path ORDER BY submitted_at DESC, response_id DESC) = 1
