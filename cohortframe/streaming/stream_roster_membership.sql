-- uses: replayed_lines, listed_ids
WITH requests AS (
    SELECT participant_id, last(change_id ORDER BY requested_at, change_id) AS last_change_id FROM roster_changes
    WHERE change_type IN ('add', 'drop') AND participant_id NOT IN (FROM missing_marks) GROUP BY ALL)
SELECT participant_id, count(line) > 0 AS is_listed, count(line) AS n_roster_rows, last_change_id
FROM (FROM listed_ids FULL JOIN requests USING (participant_id))
LEFT JOIN (FROM replayed_lines WHERE table_name = 'participants') USING (participant_id)
GROUP BY ALL
