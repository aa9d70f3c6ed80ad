-- uses: lab_values
SELECT panel_id, test, result, value_numeric, value_text FROM lab_values
