-- uses: path_facts
SELECT stem, len(kinds) AS n_files, NOT has_signal AS no_signal, n_empty > 0 AS empty_signal,
       ('eeg.eeg' IN kinds AND NOT list_has_all(kinds, ['eeg.vhdr', 'eeg.vmrk']))
           OR ('eeg.fdt' IN kinds AND 'eeg.set' NOT IN kinds) AS no_header,
       'eeg.json' NOT IN kinds AS no_sidecar, 'channels.tsv' NOT IN kinds AS no_channels
FROM (SELECT stem, list(kind) AS kinds, bool_or(is_signal) AS has_signal,
             count(*) FILTER (is_signal AND size_bytes = 0) AS n_empty
      FROM path_facts WHERE is_recording GROUP BY stem)
WHERE no_signal OR empty_signal OR no_header OR no_sidecar OR no_channels
