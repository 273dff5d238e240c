-- uses: json_members
WITH settings AS (
    SELECT *, count(*) OVER (PARTITION BY lab, key_name, number_value) AS n_alike FROM json_members
    WHERE lab IS NOT NULL AND json_type = 'number'
      AND key_name IN ('SamplingFrequency', 'PowerLineFrequency', 'EEGChannelCount'))
SELECT path, key_name, lab, number_value AS found_value,
       first(number_value) OVER (PARTITION BY lab, key_name ORDER BY n_alike DESC, number_value) AS usual_value,
       max(n_alike) OVER setting / count(*) OVER setting AS usual_share
FROM settings WINDOW setting AS (PARTITION BY lab, key_name) QUALIFY found_value <> usual_value
