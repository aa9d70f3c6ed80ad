-- uses: ride_points
SELECT upload_id, file_name, elapsed_us, time_secs, avg(watts) AS watts
FROM ride_points
WHERE point_time IS NOT NULL AND watts IS NOT NULL
GROUP BY ALL
