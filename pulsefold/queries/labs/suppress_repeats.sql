-- uses: lab_full_report
SELECT panel_id, line_no, first_name, last_name, sex, age, contraception, day_of_cycle
FROM lab_full_report
