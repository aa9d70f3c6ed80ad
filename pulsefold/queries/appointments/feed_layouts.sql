SELECT *
FROM (VALUES
    ('physio', 'user_id', 'Physiotherapist', 'Physiotherapy Appointment'),
    ('sc', 'user_id', 'S&C', 'S&C Appointment'),
    ('pilates', 'user_id', 'Pilates', 'Pilates & Gyrotonic Appointment'),
    ('doctor', 'user_id', 'Doctor', 'Doctor Appointment'),
    ('coach', 'user_id', 'Coach', 'Coach Appointment'),
    ('soft-tissue', 'user_id', 'Soft Tissue', 'Soft Tissue Therapy Appointment'),
    ('rehab-planning', 'About', 'Practitioner', 'Rehab Planning Appointment')
) AS layouts(feed, surname_header, practitioner_header, form)
