-- uses: lab_results
SELECT * FROM lab_results WHERE abnormal IN ('Low', 'High')
