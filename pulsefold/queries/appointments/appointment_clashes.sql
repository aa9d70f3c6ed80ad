-- uses: appointment_calendar
SELECT a.user_id, a.site_id, a.feed, a.practitioner, a.starts_at, a.ends_at, count(*) - 1 AS clashes
FROM appointment_calendar a
JOIN appointment_calendar b
    ON a.user_id = b.user_id AND a.starts_at < b.ends_at AND b.starts_at < a.ends_at
GROUP BY ALL
HAVING count(*) > 1
