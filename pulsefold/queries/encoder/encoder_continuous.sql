-- uses: encoder_samples
SELECT
    file_id,
    row_number()
        OVER (PARTITION BY file_id ORDER BY rep, time_in_rep NULLS LAST, row_seq) AS time_index,
    * EXCLUDE (file_id, row_seq)
FROM encoder_samples
WHERE coalesce(dist_mm, dist_mm2, speed_ms, accel_ms2, force_n, power_w) IS NOT NULL
