-- uses: lab_amendments_merge
WITH RECURSIVE trimmed AS (
    SELECT test, sex, count(*) AS total_values, 0 AS rounds, list(result_numeric) AS kept
    FROM lab_amendments_merge
    JOIN (
        SELECT DISTINCT lab_id AS reg_no, if(sex = 'M', 'male', 'female') AS sex
        FROM lab_roster
        WHERE sex IS NOT NULL
    ) USING (reg_no)
    WHERE result_numeric IS NOT NULL
    GROUP BY test, sex
    UNION ALL
    SELECT test, sex, total_values, rounds + 1,
        [x FOR x IN kept IF abs(x - mean) <= 3 * sd] AS fewer
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS sd FROM trimmed)
    WHERE rounds < 10 AND sd > 0 AND len(fewer) < len(kept)
)
SELECT
    test,
    sex,
    total_values,
    len(kept) AS kept_values,
    rounds,
    list_avg(kept) AS mean_value,
    list_stddev_samp(kept) AS sd_value,
    list_aggregate(kept, 'quantile_cont', 0.025) AS lower_limit,
    list_aggregate(kept, 'quantile_cont', 0.975) AS upper_limit
FROM trimmed
QUALIFY rounds = max(rounds) OVER (PARTITION BY test, sex)
