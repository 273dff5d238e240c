-- uses: wide_scores, sheets
WITH latest AS (
    SELECT person, wide_scores.* FROM sheets JOIN wide_scores USING (response_id)
    WHERE kind = 'score' AND person IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY person ORDER BY submitted_at DESC NULLS LAST, response_id DESC) = 1)
SELECT person AS participant_id, response_id,
       if(COLUMNS('^(kss|ces_d|bis|bas_.*)$') % 1 = 0, COLUMNS('^(kss|ces_d|bis|bas_.*)$'), NULL)::BIGINT AS '\0',
       ehi_handedness, ehi_lq,
       if(COLUMNS('^(bfi|panas|stai)_.*') % 1 = 0, COLUMNS('^(bfi|panas|stai)_.*'), NULL)::BIGINT AS '\0',
       (SELECT count(*) FROM sheet_scores s
        WHERE s.response_id = latest.response_id AND score_name <> 'ehi_lq' AND score % 1 <> 0)::INT AS n_unstorable
FROM latest
