-- uses: sidecar_outcomes
SELECT override_id, path, outcome, if(outcome = 'superseded', winner_id, NULL) AS superseded_by
FROM (SELECT override_id, path, winner_id,
             CASE WHEN value_json IS NULL OR value_json NOT IN (FROM strict_json) THEN 'unusable'
                  WHEN key_name NOT IN (SELECT key_name FROM sidecar_template) THEN 'unknown_key'
                  WHEN outcome IS NULL THEN 'no_sidecar' WHEN outcome = 'malformed' THEN 'malformed_sidecar'
                  WHEN winner_id <> override_id THEN 'superseded'
                  WHEN outcome = 'rejected' THEN 'blocked' ELSE 'applied' END AS outcome
      FROM (SELECT DISTINCT *, format('/{0}/eeg/{0}_task-{1}_eeg.json', participant_id, task) AS path
            FROM sidecar_overrides)
      LEFT JOIN sidecar_outcomes USING (path)
      LEFT JOIN (SELECT path, key_name, override_id AS winner_id FROM merged_members) USING (path, key_name))
