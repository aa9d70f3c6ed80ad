-- uses: lab_full_report
SELECT * RENAME (
    first_name AS "First Name", last_name AS "Last Name", sex AS "SEX", test_date AS "Date",
    test AS "Test", value_text AS "Value", units AS "Units", abnormal AS "Abnormal"
)
FROM lab_full_report
