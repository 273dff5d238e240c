-- uses: sheets
SELECT lab, coalesce(submitted_at, received_at)::DATE AS intake_date, count(*) AS n_sheets,
       count(DISTINCT person) AS n_participants,
       count(*) FILTER (received_at > submitted_at + INTERVAL 24 HOUR) AS n_late
FROM sheets GROUP BY ALL
