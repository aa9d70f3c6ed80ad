-- uses: dated_people, dated_weigh_ins
SELECT
    'appointment_people' AS scan_name, record_id, user_id, about, dated AS event_date,
    9001 AS entered_by
FROM dated_people
WHERE dated BETWEEN '2014-01-01' AND '2030-03-20'
UNION ALL
SELECT 'lab_people', record_id, user_id, about, dated, 9001
FROM dated_people
WHERE dated BETWEEN '2010-01-01' AND '2040-01-01'
UNION ALL
SELECT 'weights', entry_id, user_id, about, dated, 9001
FROM dated_weigh_ins
WHERE dated BETWEEN '2023-06-01' AND '3000-01-01'
