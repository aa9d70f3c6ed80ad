-- uses: power_readings, ride_catalog
SELECT
    upload_id,
    file_name,
    started_at,
    avg(watts) AS avg_power,
    max(watts) AS peak_power,
    avg(watts) FILTER (time_secs > 150) AS end_power,
    coalesce(sum(area), 0) AS work_j,
    (peak_power - end_power) / nullif(peak_power, 0) AS fatigue_index
FROM (
    SELECT
        *,
        (lead(time_secs) OVER in_order - time_secs)
            * (lead(watts) OVER in_order + watts) / 2 AS area
    FROM power_readings
    WHERE time_secs <= 180
    WINDOW in_order AS (PARTITION BY upload_id, file_name ORDER BY time_secs)
)
JOIN ride_catalog USING (upload_id, file_name)
WHERE duration_secs >= 180
GROUP BY upload_id, file_name, started_at
HAVING end_power IS NOT NULL
