-- uses: trial_samples
SELECT upload_id, file_name, point_seq, user_id, watts, weight, watts_kg, time_secs, test_pct
FROM trial_samples
