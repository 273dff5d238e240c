-- The columns of the eight study tables after the id, with their ranges or codes.
SELECT *, lower(header) AS column_name, low IS NOT NULL AND header <> 'ehi_lq' AS is_integer,
       if(table_name = 'participants', '', 'phenotype/') || table_name || '.tsv' AS file_name,
       CASE WHEN header = 'sex' THEN ['m', 'f', 'o'] WHEN header LIKE '%handedness' THEN ['l', 'r', 'a'] END AS codes
FROM (VALUES
    ('participants', 1, 'species', NULL, NULL), ('participants', 2, 'age', 0, 120),
    ('participants', 3, 'sex', NULL, NULL), ('participants', 4, 'handedness', NULL, NULL),
    ('participants', 5, 'replication', NULL, NULL), ('participants', 6, 'lab', NULL, NULL),
    ('kss', 1, 'kss', 1, 9), ('ces', 1, 'ces_d', 0, 60),
    ('bisbas', 1, 'bis', 7, 28), ('bisbas', 2, 'bas_drive', 4, 16), ('bisbas', 3, 'bas_funseek', 4, 16),
    ('bisbas', 4, 'bas_rewardresponse', 5, 20),
    ('ehi', 1, 'ehi_handedness', NULL, NULL), ('ehi', 2, 'ehi_lq', -100, 100),
    ('bfi_s', 1, 'bfi_ext', 3, 21), ('bfi_s', 2, 'bfi_agr', 3, 21), ('bfi_s', 3, 'bfi_con', 3, 21),
    ('bfi_s', 4, 'bfi_neg', 3, 21), ('bfi_s', 5, 'bfi_ope', 3, 21),
    ('panas_state', 1, 'panas_s_NA', 10, 50), ('panas_state', 2, 'panas_s_PA', 10, 50),
    ('stai_t', 1, 'stai_t_state', 20, 80), ('stai_t', 2, 'stai_t_trait', 20, 80)
) AS columns(table_name, place, header, low, high)
