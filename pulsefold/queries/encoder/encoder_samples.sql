-- uses: encoder_numbers, encoder_headers
-- One row per line and repetition, padding included.
SELECT
    file_id,
    row_seq,
    any_value(sample_no) AS time_in_rep,
    rep,
    max(value) FILTER (measure = 'dist_mm') AS dist_mm,
    max(value) FILTER (measure = 'dist_mm2') AS dist_mm2,
    max(value) FILTER (measure = 'speed_ms') AS speed_ms,
    max(value) FILTER (measure = 'accel_ms2') AS accel_ms2,
    max(value) FILTER (measure = 'force_n') AS force_n,
    max(value) FILTER (measure = 'power_w') AS power_w
FROM (
    SELECT file_id, row_seq, max(value) FILTER (clean_header = 'x') AS sample_no
    FROM encoder_numbers
    GROUP BY ALL
)
JOIN (SELECT DISTINCT file_id, rep FROM encoder_headers WHERE rep IS NOT NULL) USING (file_id)
LEFT JOIN encoder_numbers USING (file_id, row_seq, rep)
WHERE file_id IN (SELECT file_id FROM encoder_headers WHERE clean_header = 'x')
GROUP BY ALL
