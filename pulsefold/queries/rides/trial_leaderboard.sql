-- uses: full_trials
SELECT
    month_start,
    row_number() OVER (PARTITION BY month_start ORDER BY round(watts_kg, 6) DESC, user_id) AS place,
    user_id,
    about,
    watts_kg,
    trials,
    count(*) OVER (PARTITION BY month_start) AS ranked_people
FROM (
    SELECT
        date_trunc('month', started_at)::DATE AS month_start, user_id, about,
        max(avg_power / weight) AS watts_kg, count(*) AS trials
    FROM full_trials
    GROUP BY ALL
)
QUALIFY place <= 10
