-- uses: lab_panel_people
SELECT DISTINCT last_name, panel_id FROM lab_panel_people ORDER BY last_name NULLS LAST, panel_id
