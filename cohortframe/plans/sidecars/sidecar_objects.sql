-- Each sidecar, with its text as `object` if it is well-formed.
-- uses: strict_json
SELECT *, if(regexp_matches(text, '^\s*\{'), text, NULL) AS object FROM sidecars LEFT JOIN strict_json ON text = doc
