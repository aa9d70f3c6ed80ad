-- uses: ride_catalog, latest_weights
SELECT upload_id, file_name, about, user_id, weight
FROM ride_catalog
JOIN latest_weights USING (about)
