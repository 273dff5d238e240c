-- uses: named_cells, study_lines
WITH winners AS (
    SELECT file_id, row_no, participant_id, file_name FROM named_cells
    WHERE file_name = 'participants.tsv' AND participant_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY participant_id ORDER BY received_at DESC, file_id DESC, row_no DESC) = 1),
delivered AS (
    SELECT participant_id, file_id,
           [participant_id] || list(coalesce(if(is_integer, whole::VARCHAR, NULL), cell) ORDER BY place) AS cells
    FROM winners JOIN study_columns USING (file_name)
    LEFT JOIN named_cells USING (file_id, row_no, participant_id, header) GROUP BY participant_id, file_id),
roster AS (FROM study_lines WHERE table_name = 'participants')
SELECT participant_id, line, 'kept' AS outcome, NULL::BIGINT AS file_id FROM roster
ANTI JOIN winners USING (participant_id)
UNION ALL
SELECT participant_id,
       array_to_string([coalesce(if(regexp_matches(c, '["\t\r\n]'), '"' || replace(c, '"', '""') || '"', c), 'n/a')
                        FOR c IN cells], chr(9)),
       if(participant_id IN (SELECT participant_id FROM roster), 'replaced', 'inserted'), file_id
FROM delivered
