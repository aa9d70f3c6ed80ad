-- uses: detailed_results
SELECT
    user_id,
    test_day,
    count(DISTINCT test) FILTER (abnormal IN ('Low', 'High')) AS abnormal_tests
FROM detailed_results
WHERE user_id IS NOT NULL AND test_day IS NOT NULL
GROUP BY ALL
