-- uses: feed_layouts, bookable_people
SELECT DISTINCT
    site_id, feed, week_start, form, user_id, practitioner,
    if(feed = 'physio', practitioner, NULL) AS physio,
    start_date, start_time, end_date, end_time, notes
FROM booking_slots
JOIN feed_layouts USING (feed)
LEFT JOIN bookable_people ON name_key = lower(surname)
WHERE practitioner <> '' AND feed <> 'rehab-planning'
