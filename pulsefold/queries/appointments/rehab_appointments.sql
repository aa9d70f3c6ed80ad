-- uses: booking_file_rows, bookable_people
SELECT DISTINCT
    site_id, week_start, 'Rehab Planning Appointment' AS form, user_id, practitioner,
    start_date, start_time, end_date, end_time
FROM booking_file_rows
LEFT JOIN bookable_people ON name_key = lower(surname)
WHERE feed = 'rehab-planning' AND practitioner = 'Rehab Planning' AND is_dancer
