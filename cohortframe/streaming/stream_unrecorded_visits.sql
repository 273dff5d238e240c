-- uses: sheets, path_facts
SELECT response_id, participant_id, lab, submitted_at + INTERVAL 168 HOUR AS due_at FROM sheets
WHERE person IS NOT NULL AND submitted_at IS NOT NULL AND NOT EXISTS (
    FROM path_facts WHERE is_signal AND subject = person
    AND uploaded_at BETWEEN submitted_at - INTERVAL 24 HOUR AND submitted_at + INTERVAL 168 HOUR)
