-- uses: ride_points
WITH steps AS (
    SELECT
        *,
        elapsed_us - lag(elapsed_us)
            OVER (PARTITION BY upload_id, file_name ORDER BY elapsed_us) AS step,
        elapsed_us < lag(elapsed_us IGNORE NULLS) OVER (
            PARTITION BY upload_id, file_name ORDER BY point_seq
        ) AS backwards
    FROM ride_points
)
SELECT
    upload_id,
    file_name,
    count(*) AS points,
    count(*) - count(point_time) AS missing_time,
    count(*) - count(watts) AS missing_watts,
    count(*) - count(heart_rate) AS missing_heart_rate,
    count(point_time) - count(DISTINCT point_time) AS repeated_times,
    count(*) FILTER (backwards) AS out_of_order,
    count(*) FILTER (step > 2000000) AS gaps,
    nullif(max(step), 0) / 1e6 AS longest_step_secs,
    coalesce(max(time_secs) >= 180, false) AS full_length
FROM steps
GROUP BY ALL
