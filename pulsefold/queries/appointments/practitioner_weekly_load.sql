-- uses: appointment_calendar
-- By brute force: one row per minute of each session.
WITH minutes AS (
    SELECT site_id, feed, practitioner, week_start, instant, count(*) AS running
    FROM (SELECT DISTINCT * EXCLUDE (user_id) FROM appointment_calendar),
        unnest(range(starts_at, ends_at, INTERVAL 1 MINUTE)) AS instants(instant)
    GROUP BY ALL
)
SELECT site_id, feed, practitioner, week_start, sessions, booked_mins, busy_mins, peak_parallel,
    people_seen
FROM (
    SELECT
        site_id, feed, practitioner, week_start,
        sum(running)::BIGINT AS booked_mins, count(*) AS busy_mins, max(running) AS peak_parallel
    FROM minutes
    GROUP BY ALL
)
JOIN (
    SELECT
        site_id, feed, practitioner, week_start,
        count(DISTINCT (starts_at, ends_at)) AS sessions, count(DISTINCT user_id) AS people_seen
    FROM appointment_calendar
    GROUP BY ALL
) USING (site_id, feed, practitioner, week_start)
