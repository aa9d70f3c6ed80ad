-- uses: ride_points
SELECT
    upload_id, file_name, max(distance_meters) AS distance_m, max(heart_rate) AS max_hr,
    sum(heart_rate) AS hr_total, count(heart_rate) AS hr_points,
    sum(watts) AS watts_total, count(watts) AS watts_points,
    rider, ride_date, max(time_secs) AS time_s
FROM ride_points
GROUP BY ALL
