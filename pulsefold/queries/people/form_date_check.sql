-- uses: dated_people, dated_weigh_ins
SELECT
    form,
    record_id,
    start_date AS date_text,
    CASE
        WHEN start_date IS NULL THEN 'missing'
        WHEN NOT regexp_full_match(start_date, '\d\d/\d\d/\d{4}') THEN 'layout'
        WHEN dated IS NULL THEN 'impossible'
    END AS problem,
    count(problem) OVER (PARTITION BY form) AS bad_rows,
    count(*) OVER (PARTITION BY form) AS total_rows
FROM (
    SELECT 'people' AS form, record_id, start_date, dated FROM dated_people
    UNION
    SELECT 'weigh_ins', entry_id, start_date, dated FROM dated_weigh_ins
)
QUALIFY problem IS NOT NULL
