-- uses: filter_not_null
SELECT * EXCLUDE (reg_no, date_time_received, lab_comment, reported_at) FROM filter_not_null
