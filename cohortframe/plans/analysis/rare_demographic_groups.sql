-- uses: analysis_table
SELECT DISTINCT lab, age, sex, handedness, count(*) OVER (PARTITION BY lab, age, sex, handedness) AS n_participants,
       count(*) OVER (PARTITION BY lab, age // 10, sex, handedness) AS n_if_banded
FROM analysis_table QUALIFY n_participants < 5
