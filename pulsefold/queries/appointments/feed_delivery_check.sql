-- uses: named_feed_files, feed_layouts
SELECT
    *,
    first_arrival::DATE + ((8 - isodow(first_arrival)) % 7)::INT AS default_week,
    CASE
        WHEN files = 0 THEN 'missing'
        WHEN default_week < week_start THEN 'early'
        WHEN default_week > week_start THEN 'late'
        ELSE 'on_time'
    END AS status
FROM (
    SELECT
        site_id, week_start, feed, count(file_id) AS files,
        make_timestamp(epoch_us(min(arrived_at))) AS first_arrival
    FROM (SELECT DISTINCT site_id, week_start, l.feed FROM named_feed_files, feed_layouts l)
    LEFT JOIN named_feed_files USING (site_id, week_start, feed)
    GROUP BY ALL
)
