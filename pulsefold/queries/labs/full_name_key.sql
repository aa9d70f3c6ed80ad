SELECT lab_id, lower(first_name || ' ' || store_surname) AS full_name_key FROM lab_roster
