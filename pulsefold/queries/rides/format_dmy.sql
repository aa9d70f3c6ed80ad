-- uses: ride_points
SELECT upload_id, file_name, point_seq, point_time, ride_date FROM ride_points
