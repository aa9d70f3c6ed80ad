-- uses: bookable_people
-- DuckDB's levenshtein counts bytes, so names are compared by their common start and end instead.
WITH known AS (SELECT DISTINCT name_key AS name FROM bookable_people),
unmatched AS (
    SELECT lower(surname) AS name_key, count(*) AS slots
    FROM booking_slots
    WHERE surname IS NOT NULL AND lower(surname) NOT IN (SELECT name FROM known)
    GROUP BY ALL
),
near AS (
    SELECT DISTINCT name_key, name
    FROM unmatched
    JOIN known ON abs(length(name) - length(name_key)) <= 1,
        unnest(range(length(name_key) + 1)) AS places(same)
    WHERE left(name, same) = left(name_key, same) AND (
        substr(name, same + 2) IN (substr(name_key, same + 1), substr(name_key, same + 2))
        OR substr(name, same + 1) = substr(name_key, same + 2)
    )
)
SELECT name_key, slots, count(name) AS candidates, min(name) AS suggestion
FROM unmatched
LEFT JOIN near USING (name_key)
GROUP BY ALL
