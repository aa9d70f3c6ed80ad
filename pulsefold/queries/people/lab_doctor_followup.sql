-- uses: lab_test_days, appointment_calendar
SELECT
    t.user_id,
    test_day,
    abnormal_tests,
    min(starts_at) AS doctor_at,
    min(starts_at)::DATE - test_day AS wait_days,
    count(starts_at) > 0 AS followed_up
FROM lab_test_days t
LEFT JOIN (SELECT * FROM appointment_calendar WHERE feed = 'doctor') c
    ON c.user_id = t.user_id AND starts_at::DATE BETWEEN test_day AND test_day + 28
WHERE abnormal_tests > 0
GROUP BY t.user_id, test_day, abnormal_tests
