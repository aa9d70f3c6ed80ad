-- uses: lab_results
SELECT panel_id, test, user_id, COLUMNS('^(low|high)') FROM lab_results
