-- uses: ride_file_points, ride_points
-- trackpoints: ride_file_points
SELECT upload_id, file_name, point_seq, point_time, point_time::DATE AS ride_day FROM ride_points
