-- uses: filled_ranges
SELECT
    test,
    sex,
    coalesce(comments, sex) AS range_scope,
    units,
    max(lower_ref_limit) FILTER (phase IS NULL) AS low,
    max(lower_ref_limit) FILTER (phase = 'follicular') AS low_follicular,
    max(lower_ref_limit) FILTER (phase = 'luteal') AS low_luteal,
    max(lower_ref_limit) FILTER (phase = 'mid-cycle') AS low_mid_cycle,
    max(upper_ref_limit) FILTER (phase IS NULL) AS high,
    max(upper_ref_limit) FILTER (phase = 'follicular') AS high_follicular,
    max(upper_ref_limit) FILTER (phase = 'luteal') AS high_luteal,
    max(upper_ref_limit) FILTER (phase = 'mid-cycle') AS high_mid_cycle
FROM (
    SELECT *, 'male' AS sex FROM filled_ranges WHERE comments IS DISTINCT FROM 'female'
    UNION ALL
    SELECT *, 'female' FROM filled_ranges WHERE comments IS DISTINCT FROM 'male'
    UNION ALL
    SELECT *, 'unknown' FROM filled_ranges WHERE comments NOT IN ('male', 'female')
)
GROUP BY ALL
