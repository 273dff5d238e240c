-- uses: participant_scores
WITH names AS (SELECT column_name AS name FROM study_columns WHERE table_name <> 'participants' AND low IS NOT NULL),
pairs AS (
    SELECT a.score_name AS score_a, b.score_name AS score_b, a.score AS x, b.score AS y
    FROM participant_scores a JOIN participant_scores b USING (participant_id) WHERE a.score_name < b.score_name),
ranked AS (
    SELECT *, rank() OVER by_x + count(*) OVER by_x AS rank_x, rank() OVER by_y + count(*) OVER by_y AS rank_y
    FROM pairs
    WINDOW by_x AS (PARTITION BY score_a, score_b ORDER BY x), by_y AS (PARTITION BY score_a, score_b ORDER BY y))
SELECT score_a, score_b, count(x) AS n_participants, nullif(corr(x, y), 'NaN') AS pearson,
       nullif(corr(rank_x, rank_y), 'NaN') AS spearman
FROM (SELECT a.name AS score_a, b.name AS score_b FROM names a JOIN names b ON a.name < b.name)
LEFT JOIN ranked USING (score_a, score_b) GROUP BY ALL
