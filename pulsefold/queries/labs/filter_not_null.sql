SELECT * FROM lab_panels WHERE reg_no IS NOT NULL
