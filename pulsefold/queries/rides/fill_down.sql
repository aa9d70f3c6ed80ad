-- uses: ride_points
SELECT
    upload_id,
    file_name,
    point_seq,
    last_value(heart_rate IGNORE NULLS) OVER above AS heart_rate,
    last_value(cadence IGNORE NULLS) OVER above AS cadence
FROM ride_points
WINDOW above AS (PARTITION BY upload_id, file_name ORDER BY point_seq)
