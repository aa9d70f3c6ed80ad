-- uses: ride_points
WITH windows AS (
    SELECT
        upload_id, file_name, duration_secs, time_secs,
        sum(watts) OVER trailing_secs / count(*) OVER trailing_secs AS mean_watts,
        count(*) OVER trailing_secs AS points
    FROM ride_points, unnest([5, 15, 30, 60, 180]) AS durations(duration_secs)
    WHERE point_time IS NOT NULL AND watts IS NOT NULL
    WINDOW trailing_secs AS (
        PARTITION BY upload_id, file_name, duration_secs
        ORDER BY elapsed_us
        RANGE (duration_secs * 1000000 - 1) PRECEDING
    )
)
SELECT upload_id, file_name, duration_secs, mean_watts AS best_watts, time_secs AS end_secs
FROM windows
WHERE time_secs >= duration_secs AND points * 5 >= duration_secs * 4
QUALIFY row_number() OVER (
    PARTITION BY upload_id, file_name, duration_secs ORDER BY mean_watts DESC, time_secs
) = 1
