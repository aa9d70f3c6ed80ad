-- uses: lab_results
SELECT panel_id, test, user_id, low, high, reference_range FROM lab_results
