-- uses: usable_feed_files
SELECT
    file_id,
    row_number()
        OVER (PARTITION BY site_id, feed, week_start ORDER BY arrived_at, file_id) AS version,
    count(*) OVER (PARTITION BY site_id, feed, week_start) AS versions
FROM usable_feed_files
