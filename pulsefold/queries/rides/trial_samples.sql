-- uses: ride_points, ride_catalog, power_smoothing, latest_weights
SELECT
    upload_id, file_name, point_seq, user_id, point_time AS date_time,
    distance_meters, heart_rate, cadence, speed, watts, p.time_secs, p.rider,
    '2023-24' AS profiling, ride_date, smoothed_watts, mean_watts, p.about, firstname, surname,
    weight, watts / weight AS watts_kg,
    180 AS test_time, 'TT 180 s' AS test_type, p.time_secs / 180 AS test_pct
FROM ride_points p
JOIN ride_catalog USING (upload_id, file_name)
JOIN power_smoothing USING (upload_id, file_name, point_seq)
JOIN latest_weights w ON w.about = p.about
