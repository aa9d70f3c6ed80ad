-- uses: ride_points, latest_weights
WITH steps AS (
    SELECT
        *,
        lead(elapsed_us) OVER (
            PARTITION BY upload_id, file_name ORDER BY point_time, point_seq
        ) - elapsed_us AS step
    FROM ride_points
    WHERE point_time IS NOT NULL
),
kept AS (
    SELECT *, max(heart_rate) OVER (PARTITION BY user_id) AS peak_hr
    FROM steps
    JOIN latest_weights USING (about)
    WHERE heart_rate > 0
)
SELECT
    user_id,
    date_trunc('week', point_time)::DATE AS week_start,
    least(greatest(floor(heart_rate * 10 / peak_hr)::INT - 4, 1), 5) AS hr_zone,
    peak_hr,
    count(*) AS points,
    sum(if(step <= 10000000, step, 0)) / 1e6 AS zone_secs
FROM kept
GROUP BY ALL
