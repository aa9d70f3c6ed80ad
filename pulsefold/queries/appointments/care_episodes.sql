-- uses: appointment_calendar
WITH care AS (
    SELECT
        *,
        starts_at::DATE AS visit_day,
        visit_day - lag(visit_day) OVER (PARTITION BY user_id ORDER BY visit_day) AS pause
    FROM appointment_calendar
    WHERE user_id IS NOT NULL AND feed IN ('physio', 'doctor', 'soft-tissue')
)
SELECT
    user_id,
    episode_no,
    min(visit_day) AS first_day,
    max(visit_day) AS last_day,
    count(*) AS appointments,
    count(*) FILTER (feed = 'doctor') AS doctor_visits,
    sum(duration_mins)::BIGINT AS total_mins
FROM (
    SELECT
        *,
        count(*) FILTER (pause IS NULL OR pause > 14) OVER (
            PARTITION BY user_id ORDER BY visit_day
        ) AS episode_no
    FROM care
)
GROUP BY ALL
