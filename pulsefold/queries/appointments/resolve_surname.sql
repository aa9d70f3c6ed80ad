-- uses: filter_nonblank, bookable_people
SELECT * EXCLUDE (surname, name_key)
FROM filter_nonblank
LEFT JOIN bookable_people ON name_key = lower(surname)
