-- uses: dated_people
SELECT * EXCLUDE (dated, born), dated AS event_date, 9001 AS entered_by FROM dated_people
