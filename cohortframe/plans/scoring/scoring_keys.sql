-- The items of each score under each order. A negative number is a reversed item.
SELECT instrument, item_order, score_name, abs(signed) AS item_no, signed < 0 AS is_reversed
FROM (VALUES
    ('kss', 'any', 'kss', [1]),
    ('cesd', 'any', 'ces_d', range(1, 21)),
    ('ehi', 'any', 'ehi_lq', range(1, 21)),
    ('bisbas', 'general', 'bis', [2, -8, -13, -16, -19, 22, -24]),
    ('bisbas', 'general', 'bas_drive', [-3, -9, -12, -21]),
    ('bisbas', 'general', 'bas_funseek', [-5, -10, -15, -20]),
    ('bisbas', 'general', 'bas_rewardresponse', [-4, -7, -14, -18, -23]),
    ('bisbas', 'en-2', 'bis', [-1, -6, -10, -13, -15, -18, -20]),
    ('bisbas', 'en-2', 'bas_drive', [-4, -8, -12, -16]),
    ('bisbas', 'en-2', 'bas_funseek', [2, -7, -9, -17]),
    ('bisbas', 'en-2', 'bas_rewardresponse', [-3, -5, -11, -14, -19]),
    ('bfi', '', 'bfi_ext', [-1, 6, 11]), ('bfi', '', 'bfi_agr', [2, -7, 12]), ('bfi', '', 'bfi_con', [-3, -8, 13]),
    ('bfi', '', 'bfi_neg', [4, 9, -14]), ('bfi', '', 'bfi_ope', [5, -10, 15]),
    ('bfi', 'ger-1', 'bfi_ext', [2, -6, 9]), ('bfi', 'ger-1', 'bfi_agr', [-3, 7, 13]),
    ('bfi', 'ger-1', 'bfi_con', [1, -8, 12]), ('bfi', 'ger-1', 'bfi_neg', [5, 11, -15]),
    ('bfi', 'ger-1', 'bfi_ope', [4, 10, 14]),
    ('bfi', 'en-1', 'bfi_ext', [4, 5, -6]), ('bfi', 'en-1', 'bfi_agr', [-10, 11, 12]),
    ('bfi', 'en-1', 'bfi_con', [13, -14, 15]), ('bfi', 'en-1', 'bfi_neg', [1, 2, -3]),
    ('bfi', 'en-1', 'bfi_ope', [7, 8, 9]),
    ('panas', 'en-1', 'panas_s_na', [2, 4, 6, 7, 8, 11, 13, 15, 18, 20]),
    ('panas', 'en-1', 'panas_s_pa', [1, 3, 5, 9, 10, 12, 14, 16, 17, 19]),
    ('panas', 'ger-1', 'panas_s_na', [2, 5, 7, 8, 9, 12, 14, 16, 19, 20]),
    ('panas', 'ger-1', 'panas_s_pa', [1, 3, 4, 6, 10, 11, 13, 15, 17, 18]),
    ('stai_state', 'en-1', 'stai_t_state',
     [-1, -2, 3, 4, -5, 6, 7, -8, 9, -10, -11, 12, 13, 14, -15, -16, 17, 18, -19, -20]),
    ('stai_state', 'ger-1', 'stai_t_state',
     [-1, -2, 3, 4, -5, 6, 7, -8, 9, -10, -11, 12, 13, 14, -15, -16, 17, 18, -19, -20]),
    ('stai_trait', 'en-1', 'stai_t_trait',
     [-1, 2, -3, 4, 5, -6, -7, 8, 9, -10, 11, 12, -13, -14, 15, -16, 17, 18, -19, 20]),
    ('stai_trait', 'ger-1', 'stai_t_trait',
     [-1, 2, 3, 4, 5, -6, -7, 8, 9, -10, 11, 12, -13, 14, 15, -16, 17, 18, -19, 20])
) AS keys(instrument, item_order, score_name, items), unnest(items) AS each_item(signed)
