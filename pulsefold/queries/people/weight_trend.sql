-- uses: eligible_weigh_ins
WITH days AS (
    SELECT user_id, weighed_on, arg_min(weight, entry_id) AS weight
    FROM eligible_weigh_ins
    GROUP BY ALL
)
SELECT
    user_id,
    weighed_on,
    weight,
    count(*) OVER four_weeks AS days_28,
    avg(weight) OVER four_weeks AS mean_28,
    min(weight) OVER four_weeks AS min_28,
    max(weight) OVER four_weeks AS max_28,
    lag(weight) OVER by_day AS previous_weight,
    weighed_on - lag(weighed_on) OVER by_day AS days_since_previous
FROM days
WINDOW
    by_day AS (PARTITION BY user_id ORDER BY weighed_on),
    four_weeks AS (PARTITION BY user_id ORDER BY weighed_on RANGE INTERVAL 27 DAYS PRECEDING)
