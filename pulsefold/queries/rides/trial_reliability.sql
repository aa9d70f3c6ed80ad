-- uses: trial_end_power, duplicate_rides, ride_catalog
WITH scores AS (
    SELECT
        upload_id,
        about,
        unnest(['avg_power', 'peak_power', 'end_power', 'work_j', 'fatigue_index']) AS score,
        unnest([avg_power, peak_power, end_power, work_j, fatigue_index]) AS value
    FROM trial_end_power
    JOIN ride_catalog USING (upload_id, file_name)
    LEFT JOIN duplicate_rides USING (upload_id, file_name)
    WHERE is_original IS NOT false
),
retests AS (
    SELECT *, count(*) OVER own AS size, avg(value) OVER own AS group_mean
    FROM scores
    WHERE value IS NOT NULL
    WINDOW own AS (PARTITION BY score, upload_id, about)
    QUALIFY size > 1
),
squares AS (
    SELECT
        score,
        count(DISTINCT (upload_id, about)) AS g,
        count(*) AS n,
        avg(value) AS mean_value,
        sum((value - group_mean) ** 2) / (n - g) AS w,
        sum((group_mean - overall_mean) ** 2) / (g - 1) AS b,
        (n - sum(size) / n) / (g - 1) AS k,
        max(value) - min(value) AS spread
    FROM (SELECT *, avg(value) OVER (PARTITION BY score) AS overall_mean FROM retests)
    GROUP BY score
)
SELECT
    score, g AS retest_groups, n AS rides, mean_value,
    sqrt(w) AS typical_error,
    1.96 * sqrt(2 * w) AS detectable_change,
    if(g > 1 AND spread > 0.000001, (b - w) / (b + (k - 1) * w), NULL) AS icc
FROM squares
