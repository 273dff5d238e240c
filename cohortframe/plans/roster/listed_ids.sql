-- The distinct participants on the roster.
-- uses: missing_marks
SELECT DISTINCT participant_id FROM participants WHERE participant_id NOT IN (FROM missing_marks)
