-- uses: answers
SELECT lab, item, count(*) - count(answer) AS n_gaps, count(*) FILTER (is_outside) AS n_out_of_range,
       count(answer) FILTER (NOT is_outside) AS n_answers,
       count(*) FILTER (answer = low) AS n_floor, count(*) FILTER (answer = high) AS n_ceiling,
       avg(answer) FILTER (NOT is_outside) AS mean_answer, stddev_samp(answer) FILTER (NOT is_outside) AS sd_answer
FROM answers GROUP BY ALL
