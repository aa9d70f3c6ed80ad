-- uses: lab_full_report
SELECT panel_id, test, abnormal, COLUMNS('^(low|high)') FROM lab_full_report
