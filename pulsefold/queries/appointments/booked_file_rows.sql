-- uses: booking_file_rows
SELECT *
FROM booking_file_rows
WHERE CASE feed
    WHEN 'rehab-planning' THEN practitioner = 'Rehab Planning' AND is_dancer
    ELSE practitioner IS NOT NULL
END
