-- uses: listed_ids
SELECT participant_id, format('/{0}/eeg/{0}_task-rest_eeg.json', participant_id) AS expected_path,
       count(path) AS n_other_sidecars
FROM listed_ids LEFT JOIN sidecars ON participant_id = regexp_extract(path, '^/(sub-[^/]*)', 1)
WHERE expected_path NOT IN (SELECT path FROM sidecars)
GROUP BY participant_id
