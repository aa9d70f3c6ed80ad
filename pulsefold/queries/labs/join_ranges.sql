-- uses: lab_values, filled_ranges
SELECT test, panel_id, test_seq, result, r.* EXCLUDE (test)
FROM lab_values
LEFT JOIN filled_ranges r USING (test)
