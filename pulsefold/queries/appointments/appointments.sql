-- uses: booked_file_rows, feed_versions, feed_layouts, bookable_people
SELECT DISTINCT
    site_id, feed, week_start, user_id, practitioner, start_date, start_time, end_date, end_time,
    if(feed = 'rehab-planning', NULL, extras) AS extras,
    form,
    if(feed = 'physio', practitioner, NULL) AS physio
FROM booked_file_rows
JOIN feed_versions USING (file_id)
JOIN feed_layouts USING (feed)
LEFT JOIN bookable_people ON name_key = lower(surname)
WHERE version = versions
