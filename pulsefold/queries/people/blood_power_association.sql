-- uses: lab_amendments_merge, lab_panel_people, trial_progression, latest_weights
WITH sole_patients AS (
    SELECT panel_id, min(user_id) AS user_id, min(sex) AS sex
    FROM (SELECT DISTINCT panel_id, user_id, sex FROM lab_panel_people)
    GROUP BY panel_id
    HAVING count(*) = 1
),
trial_days AS (
    SELECT user_id, started_at::DATE AS day, max(avg_power / weight) AS power
    FROM trial_progression JOIN latest_weights USING (user_id)
    GROUP BY ALL
),
pairs AS (
    SELECT *, abs(date_time_received::DATE - day) AS days_apart
    FROM lab_amendments_merge JOIN sole_patients USING (panel_id) JOIN trial_days USING (user_id)
    WHERE result_numeric IS NOT NULL AND sex IS NOT NULL AND days_apart <= 28
    QUALIFY row_number() OVER (
        PARTITION BY user_id, day, test ORDER BY days_apart, date_time_received, reg_no
    ) = 1
),
fits AS (
    SELECT
        test, sex, count(*) AS pairs, count(DISTINCT user_id) AS persons,
        corr(power, result_numeric) AS correlation,
        regr_slope(power, result_numeric) AS slope,
        count(*) >= 3 AND max(power) - min(power) > 0.000001
            AND max(result_numeric) - min(result_numeric) > 0.000001 AS supported
    FROM pairs
    GROUP BY ALL
)
SELECT test, sex, pairs, persons,
    if(supported, correlation, NULL) AS correlation, if(supported, slope, NULL) AS slope
FROM fits
