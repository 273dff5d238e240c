-- Each response once, with its participant as `person` unless the id is missing.
-- uses: missing_marks
SELECT DISTINCT response_id, export_id, lab, participant_id, submitted_at, received_at,
       if(participant_id IN (FROM missing_marks), NULL, participant_id) AS person
FROM responses
