-- uses: lab_results
SELECT panel_id, test, user_id, sex, low, high FROM lab_results
