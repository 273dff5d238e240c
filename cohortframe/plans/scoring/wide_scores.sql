-- Per response and kind of scoring (score, skipna_score, own_score), the 17 scores side by side.
-- uses: sheet_scores
SELECT kind, response_id, if(kind = 'own_score', n_own, n_with_export)::INT AS n_rejected,
       kss, ces_d, bis, bas_drive, bas_funseek, bas_rewardresponse,
       CASE WHEN ehi_lq >= 40 THEN 'r' WHEN ehi_lq <= -40 THEN 'l'
            WHEN ehi_lq IS NOT NULL THEN 'a' END AS ehi_handedness,
       ehi_lq, bfi_ext, bfi_agr, bfi_con, bfi_neg, bfi_ope, panas_s_na, panas_s_pa, stai_t_state, stai_t_trait
FROM sheet_scores
UNPIVOT INCLUDE NULLS (value FOR kind IN (score, skipna_score, own_score))
PIVOT (max(value) FOR score_name IN (kss, ces_d, bis, bas_drive, bas_funseek, bas_rewardresponse, ehi_lq, bfi_ext,
       bfi_agr, bfi_con, bfi_neg, bfi_ope, panas_s_na, panas_s_pa, stai_t_state, stai_t_trait))
JOIN (SELECT response_id, count_if(own_status <> 'ok') AS n_own, count_if(status <> 'ok') AS n_with_export
      FROM sheet_statuses GROUP BY response_id) USING (response_id)
