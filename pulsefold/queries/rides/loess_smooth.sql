-- uses: ride_points, power_smoothing
SELECT upload_id, file_name, point_seq, point_time, watts, smoothed_watts
FROM ride_points
JOIN power_smoothing USING (upload_id, file_name, point_seq)
