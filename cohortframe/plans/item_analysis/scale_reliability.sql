-- uses: complete_ratings
SELECT lab, score_name, max(n) AS n_responses,
       if(max(of_total) >= 1e-9, count(*) / (count(*) - 1) * (1 - sum(of_item) / max(of_total)), NULL) AS alpha
FROM (SELECT lab, score_name, item, count(*) AS n, var_samp(keyed_value) AS of_item, var_samp(total) AS of_total
      FROM complete_ratings GROUP BY ALL)
GROUP BY ALL
