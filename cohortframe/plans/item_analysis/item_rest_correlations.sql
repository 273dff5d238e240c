-- uses: complete_ratings
SELECT score_name, item_order, item, count(*) AS n_responses,
       nullif(corr(keyed_value, total - keyed_value), 'NaN') AS correlation
FROM complete_ratings GROUP BY ALL
