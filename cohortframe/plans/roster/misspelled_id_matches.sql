-- uses: reconcile_report
WITH cores AS (
    SELECT *, regexp_replace(lower(regexp_replace(participant_id, '[^A-Za-z0-9]', '', 'g')), '^(sub)+', '') AS core
    FROM reconcile_report)
SELECT a.participant_id, b.participant_id AS subject, count(*) OVER (PARTITION BY core) = 1 AS is_unambiguous
FROM cores a JOIN cores b USING (core) WHERE a.change_type = 'drop' AND b.change_type = 'add' AND core <> ''
