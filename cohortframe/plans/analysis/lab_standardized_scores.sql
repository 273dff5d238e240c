-- uses: participant_scores
SELECT participant_id, score_name, lab, score, count(*) OVER site AS n_lab,
       if(min(score) OVER site < max(score) OVER site, (score - avg(score) OVER site) / stddev(score) OVER site, NULL)
           AS z_score
FROM participant_scores WHERE lab IS NOT NULL WINDOW site AS (PARTITION BY lab, score_name)
