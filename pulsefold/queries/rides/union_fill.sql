-- uses: ride_file_points
SELECT upload_id, file_name, point_seq, point_time, arrived_at FROM trackpoints
UNION ALL BY NAME
SELECT upload_id, file_name, point_seq, point_time FROM ride_file_points
