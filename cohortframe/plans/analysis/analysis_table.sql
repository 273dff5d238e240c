-- uses: settled_values, listed_ids
SELECT participant_id, species, age::DOUBLE::BIGINT AS age, sex, handedness, replication, lab,
       COLUMNS('^(kss|ces_d|bis|bas_.*)$')::DOUBLE::BIGINT, ehi_handedness, ehi_lq::DOUBLE AS ehi_lq,
       COLUMNS('^(bfi|panas|stai)_')::DOUBLE::BIGINT
FROM (FROM listed_ids LEFT JOIN settled_values USING (participant_id))
PIVOT (max(coalesce(text, number::VARCHAR)) FOR column_name IN (species, age, sex, handedness, replication, lab, kss,
       ces_d, bis, bas_drive, bas_funseek, bas_rewardresponse, ehi_handedness, ehi_lq, bfi_ext, bfi_agr, bfi_con,
       bfi_neg, bfi_ope, panas_s_na, panas_s_pa, stai_t_state, stai_t_trait) GROUP BY participant_id)
