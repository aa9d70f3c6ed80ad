-- uses: lab_values
SELECT panel_id, test, result, result_numeric FROM lab_values
