-- uses: lab_results
SELECT
    panel_id,
    line_no,
    if(line_no = 1, first_name, '') AS first_name,
    if(line_no = 1, last_name, '') AS last_name,
    if(line_no = 1, sex, '') AS sex,
    if(line_no = 1, age::VARCHAR, '') AS age,
    if(line_no = 1, coalesce(contraception, ''), '') AS contraception,
    if(line_no = 1, coalesce(day_of_cycle::VARCHAR, ''), '') AS day_of_cycle,
    test_date,
    test,
    value_text,
    units,
    coalesce(abnormal, '-') AS abnormal,
    coalesce(regexp_replace(COLUMNS('^(low|high).*')::VARCHAR, '\.0$', ''), '-') AS "\0",
    value_numeric
FROM (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY
                panel_id, first_name, last_name, sex, user_id, date_of_birth, contraception,
                cycle_start
            ORDER BY test_seq, range_scope NULLS LAST, units NULLS LAST
        ) AS line_no
    FROM lab_results
)
