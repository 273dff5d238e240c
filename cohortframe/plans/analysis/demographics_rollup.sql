-- uses: analysis_table
SELECT CASE grouping(replication, lab) WHEN 0 THEN 'lab' WHEN 1 THEN 'replication' ELSE 'all' END AS grain,
       replication, lab, count(*) AS n_participants, count(*) FILTER (sex = 'f') AS n_female,
       count(*) FILTER (sex = 'm') AS n_male, count(*) FILTER (sex = 'o') AS n_other,
       count(*) FILTER (handedness = 'l') AS n_left, count(*) FILTER (handedness = 'r') AS n_right,
       count(*) FILTER (handedness = 'a') AS n_ambidextrous,
       avg(age) AS age_mean, stddev_samp(age) AS age_sd, median(age) AS age_median
FROM analysis_table GROUP BY ROLLUP (replication, lab)
