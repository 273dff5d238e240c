-- A row per word, with the counts in all other documents of the three n-grams that end in it.
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                            '[^\x20\x09-\x0D]+') AS words FROM documents)),
ngrams AS (
    SELECT *, lag(word) OVER own || ' ' || word AS two, lag(word, 2) OVER own || ' ' || two AS three
    FROM words WINDOW own AS (PARTITION BY doc_id ORDER BY place)),
counts AS (
    SELECT doc_id, place, greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc_id), 1) AS c0,
           count(word) OVER (PARTITION BY word) - count(word) OVER (PARTITION BY word, doc_id) AS c1,
           count(two) OVER (PARTITION BY two) - count(two) OVER (PARTITION BY two, doc_id) AS c2,
           count(three) OVER (PARTITION BY three) - count(three) OVER (PARTITION BY three, doc_id) AS c3
    FROM ngrams),
scores AS (
    SELECT doc_id, c1, least(place, 3) - sign(c1) - sign(c2) - sign(c3) AS backoffs,
           CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER own WHEN c2 > 0 THEN c2 / lag(c1) OVER own
                ELSE greatest(c1, 1) / c0 END AS frequency
    FROM counts WINDOW own AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(c1) AS n_words, count(c1) FILTER (c1 = 0) AS n_unseen,
       coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
       coalesce(sum(log10(frequency * pow(0.4, backoffs))), 0) AS log_score,
       pow(10, -log_score / nullif(n_words, 0)) AS perplexity
FROM (SELECT doc_id FROM documents) LEFT JOIN scores USING (doc_id)
GROUP BY doc_id
