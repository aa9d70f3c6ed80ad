-- uses: bookable_people
SELECT name_key AS surname_key, user_id FROM bookable_people
