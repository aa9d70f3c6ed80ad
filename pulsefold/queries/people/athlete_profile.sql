-- uses: latest_weights, trial_daily_summary, lab_test_days, appointment_calendar
SELECT
    user_id,
    about,
    weight,
    coalesce(ride_days, 0) AS ride_days,
    last_ride_day,
    best_avg_power,
    test_day AS last_test_day,
    coalesce(abnormal_tests, 0) AS abnormal_tests,
    coalesce(appointments, 0) AS appointments,
    last_appointment
FROM (
    SELECT user_id, about FROM people QUALIFY record_id = max(record_id) OVER (PARTITION BY user_id)
)
LEFT JOIN (SELECT user_id, weight FROM latest_weights) USING (user_id)
LEFT JOIN (
    SELECT
        user_id,
        count(DISTINCT ride_date) AS ride_days,
        max(strptime(ride_date, '%d/%m/%Y'))::DATE AS last_ride_day,
        max(avg_power_w) AS best_avg_power
    FROM trial_daily_summary
    WHERE ride_date IS NOT NULL
    GROUP BY ALL
) USING (user_id)
LEFT JOIN (
    SELECT * FROM lab_test_days QUALIFY test_day = max(test_day) OVER (PARTITION BY user_id)
) USING (user_id)
LEFT JOIN (
    SELECT user_id, count(*) AS appointments, max(starts_at) AS last_appointment
    FROM appointment_calendar
    GROUP BY ALL
) USING (user_id)
