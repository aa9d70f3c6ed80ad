-- uses: dated_people
WITH days AS (
    SELECT *, [about, first_name, surname, date_of_birth] AS details
    FROM dated_people
    WHERE dated IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY user_id, dated)
),
changes AS (
    SELECT *
    FROM days
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY user_id ORDER BY dated)
)
SELECT
    user_id,
    row_number() OVER by_day AS version_no,
    about,
    first_name,
    surname,
    date_of_birth,
    dated AS valid_from,
    lead(dated) OVER by_day AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW by_day AS (PARTITION BY user_id ORDER BY dated)
