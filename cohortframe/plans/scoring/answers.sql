-- One row per distinct response and item, with the cell read as a number and the order that applies.
-- uses: instrument_items, lab_orders
SELECT response_id, export_id, lab, instrument, item, item_no, low, high, cell,
       if(instrument IN ('kss', 'cesd', 'ehi'), 'any', declared_order) AS item_order,
       if(regexp_full_match(cell, '(?i) *[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?|inf|infinity) *'),
          try_cast(cell AS DOUBLE), NULL) AS answer,
       coalesce(answer NOT BETWEEN low AND high, false) AS is_outside
FROM (SELECT DISTINCT * EXCLUDE (participant_id, submitted_at, received_at, remark) FROM responses)
UNPIVOT INCLUDE NULLS (cell FOR item IN (COLUMNS(* EXCLUDE (response_id, export_id, lab))))
JOIN instrument_items USING (item)
LEFT JOIN lab_orders USING (lab, instrument)
