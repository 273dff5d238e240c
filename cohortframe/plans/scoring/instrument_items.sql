-- Every item column with its instrument, number and range.
SELECT instrument, if(n_items = 1, prefix, prefix || '_' || n) AS item, skipped + n AS item_no, low, high
FROM (VALUES ('kss', 'kss', 0, 1, 1, 9), ('cesd', 'cesd', 0, 20, 0, 3), ('bisbas', 'bisbas', 0, 24, 1, 4),
             ('ehi', 'ehi_l', 0, 10, 0, 2), ('ehi', 'ehi_r', 10, 10, 0, 2), ('bfi', 'bfi', 0, 15, 1, 7),
             ('panas', 'panas_s', 0, 20, 1, 5), ('stai_state', 'stai_s', 0, 20, 1, 4),
             ('stai_trait', 'stai_t', 0, 20, 1, 4)) AS forms(instrument, prefix, skipped, n_items, low, high),
     generate_series(1, n_items) AS numbers(n)
