-- The participants whose last request is a drop.
-- uses: missing_marks
SELECT participant_id, requested_at AS dropped_at FROM roster_changes
WHERE change_type IN ('add', 'drop') AND participant_id NOT IN (FROM missing_marks)
QUALIFY row_number() OVER (PARTITION BY participant_id ORDER BY requested_at DESC, change_id DESC) = 1
    AND change_type = 'drop'
