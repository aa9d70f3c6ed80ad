-- uses: detailed_results
SELECT panel_id, test, user_id, result_numeric, low, high, abnormal FROM detailed_results
