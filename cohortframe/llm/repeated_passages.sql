-- Every window of 13 words, compared with the first document that has it. For the repeats, windows of 13 to 16 words
-- are paired with their first occurrence, and pairs that touch in both documents are joined.
WITH texts AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
           unnest([array_to_string(words[i:i + 12], ' ') FOR i IN generate_series(1, len(words) - 12)]) AS passage
    FROM texts),
starts AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats FROM words),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS is_removed FROM starts),
windows AS (
    SELECT doc_id, width,
           unnest([{place: i, before: words[i - 1], passage: array_to_string(words[i:i + width - 1], ' ')}
                   FOR i IN generate_series(1, len(words) - width + 1)], recursive := true)
    FROM (SELECT *, unnest([13, 14, 15, 16]) AS width FROM texts)),
pairs AS (
    SELECT *, min({doc_id: doc_id, place: place, before: before}) OVER (PARTITION BY passage) AS origin FROM windows),
aligned AS (
    SELECT doc_id, place, place + width AS beyond, [origin.doc_id, origin.place - place] AS alignment,
           max(beyond) OVER (PARTITION BY doc_id, alignment ORDER BY place, width
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM pairs WHERE origin.doc_id < doc_id AND (width = 16 OR coalesce(before <> origin.before, true))),
lengths AS (
    SELECT doc_id, coalesce(place > reach, true) AS is_first,
           beyond - max(if(is_first, place, NULL)) OVER (PARTITION BY doc_id, alignment ORDER BY place) AS n
    FROM aligned),
repeats AS (SELECT doc_id, count(*) FILTER (is_first) AS n_found, max(n) AS longest FROM lengths GROUP BY doc_id)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256,
       coalesce(max(n_found), 0) AS n_repeats, coalesce(max(longest), 0) AS longest_repeat
FROM (SELECT doc_id FROM documents) LEFT JOIN judged USING (doc_id) LEFT JOIN repeats USING (doc_id)
GROUP BY doc_id
