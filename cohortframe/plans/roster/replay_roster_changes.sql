-- uses: replayed_lines
SELECT table_name, participant_id, line FROM replayed_lines
