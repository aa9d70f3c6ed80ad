-- uses: encoder_samples
SELECT *
FROM encoder_samples
WHERE coalesce(dist_mm, dist_mm2, speed_ms, accel_ms2, force_n, power_w) IS NOT NULL
