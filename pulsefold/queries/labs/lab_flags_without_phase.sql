-- uses: lab_flags
SELECT * FROM lab_flags WHERE "Abnormal" <> 'phase-specific'
