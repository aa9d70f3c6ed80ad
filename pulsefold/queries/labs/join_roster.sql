-- uses: lab_panel_people
SELECT DISTINCT panel_id, reg_no, first_name, last_name, sex, user_id FROM lab_panel_people
