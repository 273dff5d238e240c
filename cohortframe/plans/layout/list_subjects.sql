-- uses: path_facts
SELECT subject AS participant_id, substr(subject, 5, 3) AS lab, count(*) FILTER (is_file) AS n_files,
       count(*) FILTER (is_signal) AS n_signal_files,
       coalesce(sum(size_bytes) FILTER (is_file), 0)::BIGINT AS total_bytes, max(uploaded_at) AS last_upload
FROM path_facts WHERE subject IS NOT NULL GROUP BY subject
