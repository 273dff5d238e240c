-- uses: listed_ids, withdrawn_participants, study_lines, path_facts
WITH released AS (
    SELECT participant_id, 'sub-' || left(sha256('release-1:' || participant_id), 20) AS pseudonym
    FROM listed_ids ANTI JOIN withdrawn_participants USING (participant_id))
SELECT table_name AS artifact, pseudonym, pseudonym || regexp_replace(line, '^(("[^"]*")+|[^\t]*)', '') AS entry
FROM study_lines JOIN released USING (participant_id)
UNION ALL
SELECT 'files', pseudonym, replace(path, '/' || subject, '/' || pseudonym)
FROM path_facts JOIN released ON subject = participant_id WHERE is_file AND is_legal
