-- uses: path_facts
WITH RECURSIVE links AS (
    SELECT a.subject, a.path, b.subject AS other FROM path_facts a JOIN path_facts b USING (checksum, size_bytes)
    WHERE a.is_signal AND b.is_signal AND size_bytes > 0 AND a.subject <> b.subject),
reached(subject, other) AS (
    SELECT subject, other FROM links
    UNION SELECT reached.subject, links.other FROM reached JOIN links ON reached.other = links.subject)
SELECT subject, group_subject, group_size, count(DISTINCT path) AS n_shared_files
FROM (SELECT subject, min(other) AS group_subject, count(*) AS group_size FROM reached GROUP BY subject)
JOIN links USING (subject) GROUP BY ALL
