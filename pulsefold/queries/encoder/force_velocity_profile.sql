-- uses: encoder_rep_summary
WITH lifts AS (
    SELECT
        *,
        string_split(lower(regexp_replace(file_name, '\.csv$', '')), '_') AS pieces,
        pieces[3] AS lifter,
        pieces[1] AS exercise
    FROM encoder_rep_summary
    JOIN encoder_files USING (file_id)
    WHERE mean_speed IS NOT NULL AND mean_force IS NOT NULL
),
lines AS (
    SELECT
        lifter, exercise,
        regr_intercept(mean_force, mean_speed) AS f0, regr_slope(mean_force, mean_speed) AS slope
    FROM lifts
    GROUP BY ALL
    HAVING count(*) >= 3 AND count(DISTINCT file_id) >= 2
        AND max(mean_speed) - min(mean_speed) > 0.0001
)
SELECT
    lifter,
    exercise,
    count(DISTINCT file_id) AS sets,
    count(*) AS reps,
    f0,
    slope,
    sqrt(avg(pow(mean_force - f0 - slope * mean_speed, 2))) AS rmse,
    if(slope < 0, -f0 / slope, NULL) AS v0,
    f0 * v0 / 4 AS p_max
FROM lifts
JOIN lines USING (lifter, exercise)
GROUP BY lifter, exercise, f0, slope
