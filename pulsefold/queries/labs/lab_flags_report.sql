-- uses: lab_results
SELECT rank() OVER (ORDER BY last_name NULLS LAST, panel_id, test_seq) AS report_rank, *
FROM lab_results
WHERE abnormal IS NOT NULL
