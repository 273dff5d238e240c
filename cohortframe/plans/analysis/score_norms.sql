-- uses: participant_scores
SELECT DISTINCT score_name, sex, age_band, score::BIGINT AS score,
       count(*) OVER (PARTITION BY score_name, sex, age_band, score) AS n_participants,
       count(*) OVER (PARTITION BY score_name, sex, age_band) AS n_group,
       100 * (rank() OVER (PARTITION BY score_name, sex, age_band ORDER BY score) - 1 + n_participants / 2) / n_group
           AS percentile_rank
FROM (SELECT *, (age // 10 * 10)::INT AS age_band FROM participant_scores)
WHERE score_name <> 'ehi_lq' AND sex IS NOT NULL AND age IS NOT NULL
