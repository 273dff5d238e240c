-- uses: participant_scores
WITH centred AS (
    SELECT *, avg(score) OVER (PARTITION BY score_name) AS overall, avg(score) OVER site AS lab_mean,
           min(score) OVER site < max(score) OVER site AS lab_varies
    FROM participant_scores WHERE lab IS NOT NULL WINDOW site AS (PARTITION BY lab, score_name)),
sums AS (
    SELECT score_name, count(*) AS n_participants, count(DISTINCT lab) AS n_labs, avg(score) AS grand_mean,
           sum((lab_mean - overall) ** 2) AS between_labs, sum((score - lab_mean) ** 2) AS within_labs,
           min(score) < max(score) AS varies, bool_or(lab_varies) AS any_lab_varies
    FROM centred GROUP BY score_name)
SELECT score_name, n_participants, n_labs, grand_mean,
       if(varies, between_labs / (between_labs + within_labs), NULL) AS eta_squared,
       if(n_labs > 1 AND any_lab_varies, between_labs / (n_labs - 1) / (within_labs / (n_participants - n_labs)), NULL)
           AS f_ratio
FROM sums
