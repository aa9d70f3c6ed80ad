-- uses: ride_file_points
-- The trackpoints after the rides in the inbox have been added, or have replaced their namesakes.
SELECT *, true AS from_inbox FROM ride_file_points
UNION ALL BY NAME
SELECT *, false AS from_inbox
FROM trackpoints
ANTI JOIN ride_file_points USING (upload_id, file_name)
