-- uses: dated_weigh_ins
SELECT * RENAME (dated AS event_date)
FROM dated_weigh_ins
WHERE dated BETWEEN '2023-06-01' AND '3000-01-01'
