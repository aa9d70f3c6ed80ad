SELECT *
FROM booking_slots
WHERE practitioner <> '' AND feed IN ('physio', 'sc', 'pilates', 'doctor', 'coach', 'soft-tissue')
