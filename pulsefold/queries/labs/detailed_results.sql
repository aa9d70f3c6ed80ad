-- uses: lab_values, lab_panel_people, lab_range_limits
SELECT
    v.*,
    p.* EXCLUDE (panel_id, reg_no),
    l.* EXCLUDE (test, sex),
    CASE
        WHEN v.test = 'adjusted_calcium' THEN NULL
        WHEN low IS NULL THEN 'phase-specific'
        WHEN result_numeric <= low THEN 'Low'
        WHEN result_numeric >= high THEN 'High'
    END AS abnormal
FROM lab_values v
JOIN lab_panel_people p ON p.panel_id = v.panel_id
LEFT JOIN lab_range_limits l ON l.test = v.test AND l.sex = coalesce(p.sex, 'unknown')
WHERE l.test IS NOT NULL
    OR (p.sex IS NOT NULL AND v.test NOT IN (SELECT test FROM lab_range_limits))
