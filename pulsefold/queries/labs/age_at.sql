-- uses: lab_panel_people
SELECT DISTINCT panel_id, user_id, date_of_birth, test_day, age FROM lab_panel_people
