-- uses: lab_results
SELECT * RENAME (
    first_name AS "First Name", last_name AS "Last Name", sex AS "SEX", test_date AS "Date",
    cycle_start AS first_day_current_cycle, test AS "Test", value_text AS "Value",
    units AS "Units", abnormal AS "Abnormal", reference_range AS "Reference Range"
)
FROM lab_results
