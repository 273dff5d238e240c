-- Whether each sidecar is malformed, rejected or accepted.
-- uses: check_required_keys
SELECT path, CASE WHEN object IS NULL THEN 'malformed'
       WHEN path IN (SELECT path FROM check_required_keys) THEN 'rejected'
                  ELSE 'accepted' END AS outcome
FROM sidecar_objects
