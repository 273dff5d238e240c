-- uses: path_facts
SELECT lab, uploaded_at::DATE - days_back::INT AS window_start, count(*) AS n_files,
       count(*) FILTER (NOT is_legal) AS n_illegal, n_illegal / n_files AS illegal_share
FROM path_facts, range(7) AS days(days_back) WHERE is_checked GROUP BY lab, window_start
