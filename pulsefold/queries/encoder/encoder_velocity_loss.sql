-- uses: encoder_rep_summary
WITH moving AS (SELECT * FROM encoder_rep_summary WHERE mean_speed > 0)
SELECT
    file_id,
    count(*) AS reps,
    max(mean_speed) AS best_speed,
    arg_max(mean_speed, rep) AS last_speed,
    1 - last_speed / best_speed AS velocity_loss,
    min(rep) FILTER (round(mean_speed / best_before, 6) < 0.8) AS first_slow_rep
FROM (
    SELECT
        *,
        (SELECT max(mean_speed) FROM moving b WHERE b.file_id = a.file_id AND b.rep < a.rep)
            AS best_before
    FROM moving a
)
GROUP BY file_id
