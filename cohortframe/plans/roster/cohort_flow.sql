-- uses: participant_scores, path_facts, sidecar_outcomes
WITH subjects AS (
    SELECT subject AS participant_id, bool_or(is_signal AND size_bytes > 0) AS has_signal,
           bool_or(is_signal AND size_bytes > 0 AND outcome = 'accepted') AS has_sidecar
    FROM path_facts LEFT JOIN sidecar_outcomes ON sidecar_outcomes.path = stem || '_eeg.json' GROUP BY ALL),
scored AS (SELECT participant_id, count(*) AS n_scores FROM participant_scores
     WHERE score_name <> 'ehi_lq' GROUP BY ALL)
SELECT lab, count(*) AS n_listed, count(subjects.participant_id) AS n_with_folder,
       count(*) FILTER (has_signal) AS n_with_signal, count(*) FILTER (has_sidecar) AS n_with_sidecar,
       count(age || sex) FILTER (has_sidecar) AS n_with_demographics,
       count(age || sex) FILTER (has_sidecar AND n_scores = 15) AS n_with_scores
FROM analysis_table LEFT JOIN subjects USING (participant_id) LEFT JOIN scored USING (participant_id)
GROUP BY lab
