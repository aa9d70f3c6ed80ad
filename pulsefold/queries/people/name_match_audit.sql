-- uses: bookable_people, dated_people, ride_catalog, latest_weights
WITH used AS (
    SELECT 'booking' AS source, lower(surname) AS name_key
    FROM booking_slots WHERE practitioner <> ''
    UNION ALL
    SELECT 'roster', lower(store_surname) FROM lab_roster
    UNION ALL
    SELECT 'ride', about FROM ride_catalog
),
holders AS (
    SELECT 'booking' AS source, name_key, user_id FROM bookable_people
    UNION
    SELECT 'roster', lower(surname), user_id
    FROM dated_people
    WHERE dated BETWEEN '2010-01-01' AND '2040-01-01'
    UNION
    SELECT 'ride', about, user_id FROM latest_weights
)
SELECT
    source,
    name_key,
    if(count(user_id) = 0, 'unmatched', 'ambiguous') AS problem,
    count(user_id) AS candidates,
    uses,
    min(user_id) AS lowest_user_id,
    max(user_id) AS highest_user_id
FROM (SELECT source, name_key, count(*) AS uses FROM used WHERE name_key IS NOT NULL GROUP BY ALL)
LEFT JOIN holders USING (source, name_key)
GROUP BY source, name_key, uses
HAVING candidates <> 1
