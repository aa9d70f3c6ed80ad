-- uses: encoder_continuous
WITH readings AS (
    SELECT file_id, rep, measure, time_in_rep, avg(reading) AS reading
    FROM encoder_continuous UNPIVOT (reading FOR measure IN (speed_ms, force_n, power_w))
    WHERE time_in_rep IS NOT NULL
    GROUP BY ALL
),
wanted AS (
    SELECT *, lowest + (highest - lowest) * rep_pct / 100 AS instant
    FROM (
        SELECT
            file_id, rep, measure, min(time_in_rep) AS lowest, max(time_in_rep) AS highest
        FROM readings
        GROUP BY ALL
        HAVING count(*) > 1
    ), range(101) percentages (rep_pct)
),
lines AS (
    SELECT
        *,
        (lead(reading) OVER in_order - reading) / (lead(time_in_rep) OVER in_order - time_in_rep)
            AS slope
    FROM readings
    WINDOW in_order AS (PARTITION BY file_id, rep, measure ORDER BY time_in_rep)
),
stretched AS (
    SELECT w.file_id, w.measure, rep_pct, reading + coalesce(slope, 0) * (instant - time_in_rep) AS value
    FROM wanted w
    ASOF JOIN lines l
        ON w.file_id = l.file_id AND w.rep = l.rep AND w.measure = l.measure AND instant >= time_in_rep
)
SELECT
    pieces[3] AS lifter, pieces[1] AS exercise, pieces[2] AS load_label, measure, rep_pct,
    count(*) AS reps, avg(value) AS mean_value, stddev_samp(value) AS sd_value
FROM stretched
JOIN (
    SELECT file_id, string_split(lower(regexp_replace(file_name, '\.csv$', '')), '_') AS pieces
    FROM encoder_files
) USING (file_id)
WHERE len(pieces) >= 3
GROUP BY ALL
