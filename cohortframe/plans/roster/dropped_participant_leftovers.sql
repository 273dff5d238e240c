-- uses: withdrawn_participants
SELECT DISTINCT participant_id, path, dropped_at, size_bytes
FROM (SELECT *, unnest(regexp_extract_all(path, 'sub-[A-Za-z0-9]+')) AS participant_id FROM file_manifest)
JOIN withdrawn_participants USING (participant_id)
WHERE is_file
