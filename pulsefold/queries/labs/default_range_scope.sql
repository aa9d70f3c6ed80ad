-- uses: lab_results
SELECT panel_id, test, user_id, sex, range_scope FROM lab_results
