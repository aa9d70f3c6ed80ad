SELECT lab_id, sex, CASE sex = 'M' WHEN true THEN 'male' WHEN false THEN 'female' END AS read_as
FROM lab_roster
