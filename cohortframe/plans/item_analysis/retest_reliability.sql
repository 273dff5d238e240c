-- uses: sheet_scores, sheets
WITH dated AS (
    SELECT *, first(score) OVER series AS test, first(submitted_at) OVER series AS tested_at
    FROM sheet_scores JOIN sheets USING (response_id)
    WHERE score IS NOT NULL AND submitted_at IS NOT NULL AND person IS NOT NULL
    WINDOW series AS (PARTITION BY person, score_name ORDER BY submitted_at, response_id)),
retests AS (
    FROM dated WHERE submitted_at >= tested_at + INTERVAL 168 HOUR
    QUALIFY row_number() OVER (PARTITION BY person, score_name ORDER BY submitted_at, response_id) = 1)
SELECT score_name, count(*) AS n_pairs, avg(score - test) AS mean_change,
       nullif(corr(test, score), 'NaN') AS correlation
FROM retests GROUP BY ALL
