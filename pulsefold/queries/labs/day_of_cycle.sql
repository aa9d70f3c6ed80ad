-- uses: lab_panel_people
SELECT panel_id, user_id, cycle_start, test_day, day_of_cycle FROM lab_panel_people
