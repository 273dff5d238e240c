-- uses: path_facts
SELECT path, row_number() OVER (ORDER BY path) AS path_no, count(*) OVER () AS n_illegal,
       (SELECT count(*) FROM path_facts WHERE is_checked) AS n_checked
FROM path_facts WHERE is_checked AND NOT is_legal
