-- uses: detailed_results
SELECT
    panel_id, first_name, last_name, user_id, sex, date_of_birth, age, contraception,
    strftime(test_day, '%d/%m/%Y') AS test_date, cycle_start, day_of_cycle,
    test, test_seq, value_text, units, range_scope, abnormal,
    low, low_follicular, low_luteal, low_mid_cycle,
    high, high_follicular, high_luteal, high_mid_cycle,
    coalesce(regexp_replace(low::VARCHAR, '\.0$', ''), 'NA') || ' - '
        || coalesce(regexp_replace(high::VARCHAR, '\.0$', ''), 'NA') AS reference_range,
    value_numeric
FROM detailed_results
