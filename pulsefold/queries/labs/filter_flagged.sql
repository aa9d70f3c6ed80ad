-- uses: flag_result
SELECT * FROM flag_result WHERE abnormal IS NOT NULL
