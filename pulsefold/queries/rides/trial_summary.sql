-- uses: trial_daily_summary
SELECT
    rider AS dancer, ride_date AS date, user_id, exercise AS "Exercise", weight_kg AS "Weight (kg)",
    distance_m AS "Distance (m)", time_s AS "Time (s)", max_hr AS "Max HR",
    avg_hr AS "Average HR", avg_power_w AS "Average Power (W)"
FROM trial_daily_summary
