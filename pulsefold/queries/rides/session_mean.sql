-- uses: ride_points, ride_catalog
SELECT upload_id, file_name, point_seq, watts, mean_watts
FROM ride_points
JOIN ride_catalog USING (upload_id, file_name)
