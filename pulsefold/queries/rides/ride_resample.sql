-- uses: power_readings
WITH pairs AS (
    SELECT
        *,
        lead(elapsed_us) OVER in_order - elapsed_us AS step,
        lead(watts) OVER in_order - watts AS rise
    FROM power_readings
    WINDOW in_order AS (PARTITION BY upload_id, file_name ORDER BY elapsed_us)
)
SELECT upload_id, file_name, elapsed_us // 1000000 AS elapsed_sec, watts, false AS filled
FROM power_readings
WHERE elapsed_us % 1000000 = 0
UNION ALL
SELECT
    upload_id,
    file_name,
    elapsed_us // 1000000 + ahead AS sec,
    watts + rise * (sec * 1000000 - elapsed_us) / step,
    true
FROM pairs, range(1, 11) AS offsets(ahead)
WHERE step <= 10000000 AND sec * 1000000 < elapsed_us + step
