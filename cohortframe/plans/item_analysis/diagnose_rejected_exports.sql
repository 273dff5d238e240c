-- uses: answers
WITH given AS (
    FROM answers JOIN (SELECT response_id, row_number() OVER () AS row_no FROM responses) USING (response_id)
    WHERE answer IS NOT NULL),
moved AS (
    SELECT export_id, instrument, low, high, shift, is_outside,
           if(answer + shift BETWEEN low AND high, floor(answer + shift), NULL) AS category
    FROM given, (VALUES (-1), (0), (1)) AS shifts(shift)),
guesses AS (
    SELECT export_id, instrument, shift FROM moved GROUP BY export_id, instrument, shift
    QUALIFY row_number() OVER (PARTITION BY export_id, instrument
                               ORDER BY count(category) DESC, abs(shift), shift) = 1),
pooled AS (
    SELECT instrument, category, count(*) AS n FROM moved SEMI JOIN guesses USING (export_id, instrument, shift)
    WHERE category IS NOT NULL GROUP BY ALL),
fits AS (
    SELECT export_id, instrument, shift, count(category) AS n_inside,
           bool_or(category IS NULL AND NOT is_outside) AS does_harm,
           sum(ln(if(category IS NULL, 0.001, (coalesce(n, 0) + 1) / (total + high - low + 1)))) AS fit
    FROM moved LEFT JOIN pooled USING (instrument, category)
    LEFT JOIN (SELECT instrument, sum(n) AS total FROM pooled GROUP BY ALL) USING (instrument)
    GROUP BY ALL),
best AS (
    SELECT export_id, instrument, arg_max(tried.shift, tried.fit) AS step, max(tried.fit - plain.fit) AS evidence,
           arg_max(tried.n_inside, tried.fit) AS n_inside
    FROM fits AS tried JOIN fits AS plain USING (export_id, instrument)
    WHERE plain.shift = 0 AND tried.n_inside > plain.n_inside AND NOT tried.does_harm GROUP BY ALL),
exports AS (
    SELECT export_id, instrument,
           count(DISTINCT row_no) AS n_rows, count(DISTINCT row_no) FILTER (is_outside) AS n_bad_rows,
           bool_and(NOT is_outside OR answer IN (-999, -99, -77, -9, -1, 77, 88, 99, 999)) AS only_codes
    FROM given GROUP BY ALL)
SELECT export_id, instrument, n_rows, n_bad_rows,
       CASE WHEN evidence >= ln(20) AND n_inside > 1 THEN 'shifted_scale' WHEN evidence > -ln(20) THEN 'undetermined'
            WHEN only_codes THEN 'missing_code' ELSE 'typing_slips' END AS cause,
       if(cause = 'shifted_scale', step, NULL) AS shift
FROM exports LEFT JOIN best USING (export_id, instrument) WHERE n_bad_rows > 0
