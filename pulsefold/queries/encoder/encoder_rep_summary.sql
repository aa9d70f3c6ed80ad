-- uses: encoder_continuous
SELECT
    file_id,
    rep,
    count(*) AS samples,
    min(time_index) AS first_index,
    max(dist_mm2) AS range_mm,
    avg(speed_ms) AS mean_speed,
    max(speed_ms) AS peak_speed,
    avg(force_n) AS mean_force,
    max(force_n) AS peak_force,
    avg(power_w) AS mean_power,
    max(power_w) AS peak_power,
    first(time_in_rep ORDER BY power_w DESC, time_index)
        FILTER (power_w IS NOT NULL) AS peak_power_at
FROM encoder_continuous
GROUP BY ALL
