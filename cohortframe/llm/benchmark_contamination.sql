-- Every window of every document, joined to the benchmark's windows of that length.
WITH split AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)),
patterns AS (
    SELECT item_id, least(len(words), 13) AS n,
           unnest([words[i:i + 12] FOR i IN generate_series(1, greatest(len(words) - 12, 1))]) AS pattern
    FROM split WHERE doc_id IS NULL AND len(words) > 0),
windows AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - n + 1)) AS start,
           unnest([words[i:i + n - 1] FOR i IN generate_series(1, len(words) - n + 1)]) AS pattern
    FROM split, (SELECT DISTINCT n FROM patterns) WHERE doc_id IS NOT NULL),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_places, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + n)) AS place FROM windows JOIN patterns USING (pattern))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_places, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
