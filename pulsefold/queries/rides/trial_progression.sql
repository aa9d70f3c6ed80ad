-- uses: full_trials
SELECT
    upload_id,
    file_name,
    user_id,
    row_number() OVER in_order AS trial_no,
    started_at,
    avg_power,
    lag(avg_power) OVER in_order AS previous_power,
    started_at::DATE - lag(started_at::DATE) OVER in_order AS days_since_previous,
    max(avg_power) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before,
    best_before IS NULL OR avg_power > best_before + 0.000001 AS is_best
FROM full_trials
WINDOW in_order AS (PARTITION BY user_id ORDER BY started_at, upload_id, file_name)
