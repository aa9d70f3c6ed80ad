-- uses: dated_people
SELECT DISTINCT lower(surname) AS name_key, user_id
FROM dated_people
WHERE surname IS NOT NULL AND dated BETWEEN '2014-01-01' AND '2030-03-20'
