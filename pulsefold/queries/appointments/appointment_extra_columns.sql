-- uses: booked_file_rows, feed_versions, feed_layouts, bookable_people, usable_feed_files
SELECT * EXCLUDE (extras)
FROM (
    SELECT DISTINCT
        if(feed = 'coach', 'Coaching Appointment', form) AS target_form,
        site_id, week_start, user_id, practitioner, start_date, start_time, end_date, end_time,
        nullif(nullif(records[row_seq + 1][list_position(header, 'Notes')], ''), 'NA') AS notes,
        nullif(nullif(records[row_seq + 1][list_position(header, 'Room')], ''), 'NA') AS room,
        extras
    FROM booked_file_rows
    JOIN feed_versions USING (file_id)
    JOIN feed_layouts USING (feed)
    JOIN (SELECT file_id, header, records FROM usable_feed_files) USING (file_id)
    LEFT JOIN bookable_people ON name_key = lower(surname)
    WHERE version = versions AND feed != 'rehab-planning'
        AND strftime(try_strptime(start_date, '%d/%m/%Y'), '%d/%m/%Y') = start_date
)
