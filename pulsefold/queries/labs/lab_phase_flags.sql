-- uses: detailed_results
SELECT DISTINCT
    panel_id,
    test,
    result_numeric,
    day_of_cycle,
    CASE
        WHEN day_of_cycle < 12 THEN 'follicular'
        WHEN day_of_cycle < 16 THEN 'mid-cycle'
        ELSE 'luteal'
    END AS phase,
    CASE phase
        WHEN 'follicular' THEN low_follicular WHEN 'luteal' THEN low_luteal ELSE low_mid_cycle
    END AS phase_low,
    CASE phase
        WHEN 'follicular' THEN high_follicular WHEN 'luteal' THEN high_luteal ELSE high_mid_cycle
    END AS phase_high,
    CASE
        WHEN phase_low IS NULL AND phase_high IS NULL THEN 'no_range'
        WHEN result_numeric <= phase_low THEN 'Low'
        WHEN result_numeric >= phase_high THEN 'High'
        ELSE 'Normal'
    END AS flag
FROM detailed_results
WHERE abnormal = 'phase-specific'
    AND result_numeric IS NOT NULL
    AND day_of_cycle BETWEEN 0 AND 34
    AND coalesce(
        low_follicular, low_luteal, low_mid_cycle, high_follicular, high_luteal, high_mid_cycle
    ) IS NOT NULL
QUALIFY rank() OVER (PARTITION BY panel_id, test ORDER BY day_of_cycle) = 1
