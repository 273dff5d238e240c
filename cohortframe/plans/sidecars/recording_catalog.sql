-- uses: harmonize_sidecars, path_facts
WITH described AS (
    SELECT path, nullif(regexp_extract(path, '^/(sub-[^/]*)', 1), '') AS subject,
           max(number_value) FILTER (key_name = 'SamplingFrequency') AS sampling_hz,
           max(number_value) FILTER (key_name = 'PowerLineFrequency') AS power_line_hz,
           max(number_value) FILTER (key_name = 'EEGChannelCount') AS n_channels,
           max(number_value) FILTER (key_name = 'RecordingDuration') AS duration_s,
           nullif(max(text_value) FILTER (key_name = 'EEGReference' AND json_type = 'string'), 'n/a') AS eeg_reference,
           nullif(max(text_value) FILTER (key_name = 'InstitutionName' AND json_type = 'string'), 'n/a') AS institution
    FROM harmonize_sidecars GROUP BY path)
SELECT described.*, count(stem) AS n_signal_files, coalesce(sum(size_bytes), 0)::BIGINT AS signal_bytes
FROM described LEFT JOIN path_facts ON is_signal AND stem || '_eeg.json' = described.path
GROUP BY ALL
