-- uses: lab_values, lab_results
SELECT
    panel_id,
    test,
    reg_no,
    result,
    CASE
        WHEN NOT EXISTS (FROM lab_roster WHERE lab_id = reg_no) THEN 'not_on_roster'
        WHEN NOT EXISTS (FROM lab_roster WHERE lab_id = reg_no AND sex IS NOT NULL)
            THEN 'sex_missing'
        ELSE 'no_range_for_sex'
    END AS reason
FROM lab_values
ANTI JOIN lab_results USING (panel_id, test)
WHERE result IS NOT NULL
