-- uses: booked_file_rows, feed_versions
SELECT
    site_id, feed, week_start, lower(surname) AS surname_key, practitioner,
    start_date, start_time, end_time,
    CASE
        WHEN max(version) < max(versions) THEN 'cancelled'
        WHEN min(version) = 1 THEN 'kept'
        ELSE 'added'
    END AS status,
    arg_min(file_id, version) AS first_file_id,
    arg_max(file_id, version) AS last_file_id
FROM booked_file_rows
JOIN feed_versions USING (file_id)
GROUP BY ALL
