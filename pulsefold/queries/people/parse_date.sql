-- uses: dated_people
SELECT record_id, start_date, dated, date_of_birth, born FROM dated_people
