-- People with their two dates read.
SELECT
    *,
    try_strptime(regexp_extract(start_date, '^\d{1,2}/\d{1,2}/\d{4}'), '%d/%m/%Y')::DATE AS dated,
    try_strptime(regexp_extract(date_of_birth, '^\d{1,2}-\d{1,2}-\d{4}'), '%d-%m-%Y')::DATE AS born
FROM people
