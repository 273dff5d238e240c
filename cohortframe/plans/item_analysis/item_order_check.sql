-- uses: answers, scoring_keys
WITH complete AS (
    SELECT * RENAME (item_order AS declared) FROM answers
    WHERE lab IS NOT NULL AND instrument IN ('bisbas', 'bfi', 'panas', 'stai_trait')
    QUALIFY bool_and(answer IS NOT NULL AND NOT is_outside) OVER (PARTITION BY response_id, instrument)),
tried AS (
    SELECT *, if(is_reversed, low + high - answer, answer) AS keyed,
           sum(keyed) OVER (PARTITION BY response_id, item_order, score_name) AS total
    FROM complete JOIN scoring_keys USING (instrument, item_no)),
items AS (
    SELECT lab, instrument, item_order, declared, score_name, item, count(*) AS n_responses,
           var_samp(keyed) AS of_item, var_samp(total) AS of_total
    FROM tried GROUP BY ALL HAVING n_responses >= 5),
alphas AS (
    SELECT lab, instrument, item_order, declared, score_name, n_responses,
           if(max(of_total) >= 1e-9, count(*) / (count(*) - 1) * (1 - sum(of_item) / max(of_total)), NULL) AS alpha
    FROM items GROUP BY ALL),
fits AS (
    SELECT lab, instrument, item_order, declared, n_responses,
           if(count(alpha) = count(*), avg(alpha), NULL) AS mean_alpha
    FROM alphas GROUP BY ALL)
SELECT * EXCLUDE declared,
       if(mean_alpha IS NULL, NULL, 1 + (SELECT count(*) FROM fits rival WHERE rival.lab = fits.lab
          AND rival.instrument = fits.instrument AND rival.mean_alpha > fits.mean_alpha + 1e-6))::INT AS fit_rank,
       declared IS NOT DISTINCT FROM item_order AS is_declared
FROM fits
