-- uses: dated_people
SELECT DISTINCT
    lab_id AS reg_no,
    r.first_name,
    last_name,
    CASE r.sex = 'M' WHEN true THEN 'male' WHEN false THEN 'female' END AS sex,
    lower(r.first_name || ' ' || store_surname) AS full_name_key,
    user_id,
    born AS date_of_birth
FROM lab_roster r
LEFT JOIN (SELECT * FROM dated_people WHERE dated BETWEEN '2010-01-01' AND '2040-01-01')
    ON lower(surname) = lower(store_surname)
WHERE lab_id IS NOT NULL
