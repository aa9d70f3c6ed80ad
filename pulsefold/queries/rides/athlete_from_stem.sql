-- uses: ride_catalog
SELECT upload_id, file_name, rider FROM ride_catalog
