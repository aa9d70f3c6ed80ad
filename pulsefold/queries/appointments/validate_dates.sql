-- uses: booking_file_rows
SELECT
    file_id,
    row_seq,
    start_date,
    CASE
        WHEN start_date IS NULL THEN 'missing'
        WHEN NOT regexp_full_match(start_date, '\d\d/\d\d/\d{4}') THEN 'layout'
        WHEN try_strptime(start_date, '%d/%m/%Y') IS NULL THEN 'impossible'
    END AS problem,
    count(problem) OVER (PARTITION BY file_id) AS bad_rows,
    count(*) OVER (PARTITION BY file_id) AS total_rows
FROM booking_file_rows
QUALIFY problem IS NOT NULL
