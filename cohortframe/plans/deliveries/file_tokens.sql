-- Every cell of every file as written, by record (0 is the header) and column, and whether the file is readable.
WITH texts AS (
    SELECT file_id, regexp_replace(body, '^\x{FEFF}', '') || chr(13) || chr(10) AS text,
           regexp_extract_all(text, '(|"(?:[^"]|"")*"|[^\t\n"][^\t\n]*?)(\t|\r?\n)') AS tokens,
           array_to_string(tokens, '') = text AS quotes_close
    FROM tsv_files),
tokens AS (
    SELECT *, count(*) FILTER (token LIKE '%' || chr(10))
              OVER (PARTITION BY file_id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
    FROM (SELECT file_id, quotes_close, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS n FROM texts)),
filled AS (
    SELECT *, regexp_replace(token, '(\t|\r?\n)\z', '') AS raw FROM tokens
    QUALIFY raw <> '' OR count(*) OVER (PARTITION BY file_id, line) > 1),
placed AS (
    SELECT file_id, quotes_close, (dense_rank() OVER (PARTITION BY file_id ORDER BY line) - 1)::INT AS row_no,
           (row_number() OVER (PARTITION BY file_id, line ORDER BY n))::INT AS column_no,
           if(raw LIKE '"%', replace(substr(raw, 2, length(raw) - 2), '""', '"'), raw) AS text
    FROM filled)
SELECT file_id, row_no, column_no, text FROM placed WINDOW file AS (PARTITION BY file_id)
QUALIFY quotes_close AND max(column_no) OVER file = max(column_no) FILTER (row_no = 0) OVER file
