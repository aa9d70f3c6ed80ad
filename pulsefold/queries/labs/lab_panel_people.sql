-- uses: dated_people
SELECT DISTINCT
    panel_id,
    reg_no,
    r.first_name,
    r.last_name,
    CASE WHEN r.sex = 'M' THEN 'male' WHEN r.sex IS NOT NULL THEN 'female' END AS sex,
    user_id,
    born AS date_of_birth,
    make_timestamp(epoch_us(date_time_received))::DATE AS test_day,
    round((test_day - born) / 365)::INT AS age,
    contraception,
    began AS cycle_start,
    test_day - began AS day_of_cycle
FROM lab_panels
LEFT JOIN lab_roster r ON lab_id = reg_no
LEFT JOIN (SELECT * FROM dated_people WHERE dated BETWEEN '2010-01-01' AND '2040-01-01') p
    ON lower(p.surname) = lower(store_surname)
LEFT JOIN (
    SELECT
        *,
        try_strptime(regexp_extract(cycle_start, '^\d{1,2}-\d{1,2}-\d{4}'), '%d-%m-%Y')::DATE
            AS began
    FROM cycle_surveys
) s ON lower(s.about) = lower(r.first_name || ' ' || store_surname)
WHERE reg_no IS NOT NULL
