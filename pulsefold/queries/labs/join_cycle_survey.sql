-- uses: lab_panel_people
SELECT DISTINCT panel_id, contraception, cycle_start FROM lab_panel_people
