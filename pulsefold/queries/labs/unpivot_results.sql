-- uses: lab_values
SELECT panel_id, test, test_seq, result FROM lab_values
