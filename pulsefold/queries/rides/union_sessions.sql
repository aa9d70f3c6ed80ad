-- uses: ride_catalog, ride_file_points
SELECT upload_id, file_name, points, started_at FROM ride_catalog
UNION ALL
SELECT upload_id, file_name, count(*), make_timestamp(epoch_us(min(point_time)))
FROM ride_file_points
GROUP BY ALL
