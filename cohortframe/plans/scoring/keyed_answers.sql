-- The answers that belong to a score under the declared order.
-- uses: answers, scoring_keys
SELECT *, if(is_reversed, low + high - answer, answer) AS keyed_value,
       coalesce(keyed_value, CASE WHEN instrument = 'bfi' THEN 4 WHEN instrument LIKE 'stai%' THEN 2.5
                                  WHEN instrument <> 'kss' THEN 0 END) AS filled_value
FROM answers JOIN scoring_keys USING (instrument, item_order, item_no)
