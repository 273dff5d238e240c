-- The texts among sidecars and overrides that are exactly one JSON value. DuckDB alone also allows trailing
-- commas, NaN and Infinity.
SELECT text FROM (SELECT doc AS text FROM sidecars UNION SELECT value_json FROM sidecar_overrides)
WHERE json_valid(text)
  AND NOT regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
