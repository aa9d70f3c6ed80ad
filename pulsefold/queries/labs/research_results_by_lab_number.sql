-- uses: lab_amendments_merge, lab_panel_people
-- The research extract, with each subject's lab number in place of its code.
WITH results AS (
    FROM lab_amendments_merge
    JOIN (
        SELECT panel_id, min(sex) AS sex, min(age) AS age
        FROM lab_panel_people
        GROUP BY panel_id
        HAVING count(DISTINCT (user_id, sex)) = 1 AND count(user_id) > 0 AND count(sex) > 0
    ) USING (panel_id)
    WHERE result_numeric IS NOT NULL
),
subjects AS (
    SELECT reg_no, sex, floor(min(age) / 5)::INT * 5 AS band FROM results GROUP BY ALL
),
blanked AS (
    SELECT reg_no, sex, if(count(*) OVER (PARTITION BY sex, band) >= 5, band, NULL) AS age_band
    FROM subjects
),
released AS (
    FROM blanked QUALIFY count(*) OVER (PARTITION BY sex, age_band) >= 5
)
SELECT
    reg_no, sex, age_band,
    dense_rank() OVER (PARTITION BY reg_no ORDER BY date_time_received) AS sample_no,
    date_time_received::DATE - min(date_time_received::DATE) OVER (PARTITION BY reg_no) AS study_day,
    test, result_numeric, if(result[1] IN ('<', '>'), result[1], NULL) AS censor
FROM results
JOIN released USING (reg_no, sex)
