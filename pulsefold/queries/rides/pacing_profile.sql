-- uses: ride_points
SELECT
    upload_id,
    file_name,
    elapsed_us // 18000000 + 1 AS segment,
    count(*) AS points,
    avg(watts) AS avg_watts,
    avg(watts) / nullif(any_value(ride_watts), 0) AS relative_power,
    avg(heart_rate) AS avg_heart_rate,
    avg(cadence) AS avg_cadence
FROM (
    SELECT *, avg(watts) OVER (PARTITION BY upload_id, file_name) AS ride_watts
    FROM ride_points
    WHERE watts IS NOT NULL AND time_secs < 180
)
GROUP BY ALL
