-- uses: detailed_results
WITH measured AS (
    SELECT
        panel_id,
        test AS name,
        coalesce(sex, 'unknown') AS gender,
        coalesce(strftime(test_day, '%Y-%m'), 'unknown') AS period,
        bool_or(abnormal = 'Low') AS is_low,
        bool_or(abnormal = 'High') AS is_high
    FROM detailed_results
    WHERE value_text IS NOT NULL
    GROUP BY ALL
)
SELECT
    coalesce(name, 'all') AS test,
    coalesce(gender, 'all') AS sex,
    coalesce(period, 'all') AS test_month,
    count(*) AS measurements,
    count(*) FILTER (is_low) AS lows,
    count(*) FILTER (is_high) AS highs,
    count(*) FILTER (is_low OR is_high) / count(*) AS abnormal_share
FROM measured
GROUP BY CUBE (name, gender, period)
HAVING measurements > 0
