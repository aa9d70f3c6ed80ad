-- uses: ride_points
SELECT upload_id, file_name, point_seq, point_time, time_secs FROM ride_points
