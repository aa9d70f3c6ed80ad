-- uses: booked_file_rows
SELECT * FROM booked_file_rows WHERE feed = 'rehab-planning'
