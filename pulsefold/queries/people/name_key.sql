SELECT record_id, surname, lower(surname) AS surname_key FROM people
