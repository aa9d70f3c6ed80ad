-- uses: appointments_resolved
WITH timed AS (
    SELECT
        *,
        [
            try_strptime(regexp_extract(part[1], '^\d{1,2}/\d{1,2}/\d{4}'), '%d/%m/%Y')::DATE + CASE
                WHEN regexp_full_match(part[2], '(?i)(0?[1-9]|1[0-2]):\d\d [ap]m')
                    THEN try_strptime(upper(part[2]), '%I:%M %p')
                WHEN regexp_full_match(part[2], '\d?\d:\d\d') THEN try_strptime(part[2], '%H:%M')
            END::TIME
            FOR part IN [[start_date, start_time], [coalesce(end_date, start_date), end_time]]
        ] AS bounds
    FROM appointments_resolved
)
SELECT DISTINCT
    site_id, feed, practitioner, user_id,
    bounds[1] AS starts_at,
    bounds[2] AS ends_at,
    date_diff('minute', bounds[1], bounds[2]) AS duration_mins,
    date_trunc('week', bounds[1])::DATE AS week_start
FROM timed
WHERE bounds[1] < bounds[2]
