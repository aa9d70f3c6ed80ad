-- uses: ride_points
WITH rides AS (
    SELECT
        upload_id,
        file_name,
        list((point_time, distance_meters, heart_rate, cadence, speed, watts) ORDER BY point_seq)
            AS content
    FROM ride_points
    GROUP BY ALL
)
SELECT
    upload_id,
    file_name,
    first_value(upload_id) OVER precedence AS original_upload_id,
    first_value(file_name) OVER precedence AS original_file_name,
    row_number() OVER precedence = 1 AS is_original,
    count(*) OVER (PARTITION BY content) AS copies,
    len(content) AS points
FROM rides
WINDOW precedence AS (PARTITION BY content ORDER BY upload_id, length(file_name), file_name)
QUALIFY copies > 1
