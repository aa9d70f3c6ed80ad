-- uses: ride_file_points
SELECT upload_id, file_name, count(*) AS points, count(heart_rate) AS heart_rate_points
FROM ride_file_points
GROUP BY ALL
