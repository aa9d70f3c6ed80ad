-- uses: trial_end_power, ride_catalog, latest_weights
SELECT upload_id, file_name, user_id, about, weight, t.started_at, avg_power
FROM trial_end_power t
JOIN ride_catalog USING (upload_id, file_name)
JOIN latest_weights USING (about)
