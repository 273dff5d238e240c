-- The old and added rows that no drop at a later moment removes.
-- uses: row_lines
FROM row_lines r WHERE NOT EXISTS (
    FROM roster_changes d WHERE d.change_type = 'drop' AND d.participant_id = r.participant_id
    AND (r.change_id IS NULL OR (d.requested_at, d.change_id) > (r.requested_at, r.change_id)))
