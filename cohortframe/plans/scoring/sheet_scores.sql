-- Per response and numeric score: its value strictly, with gaps tolerated, and judged without its export.
-- uses: keyed_answers, sheet_statuses
SELECT response_id, score_name,
       if(status = 'ok', strict, NULL) AS score,
       if(status = 'ok', tolerant, NULL) AS skipna_score,
       if(own_status = 'ok', strict, NULL) AS own_score
FROM (SELECT response_id, instrument, score_name,
             sum(if(item_no > 10, filled_value, -filled_value)) / nullif(sum(filled_value), 0) * 100 AS quotient,
             CASE WHEN instrument = 'ehi' THEN quotient
                  WHEN count(answer) = count(*) THEN sum(keyed_value) END AS strict,
             if(instrument = 'ehi', quotient, sum(filled_value)) AS tolerant
      FROM keyed_answers GROUP BY response_id, instrument, score_name)
JOIN sheet_statuses USING (response_id, instrument)
