-- uses: merged_points, trial_daily_summary
-- trackpoints: merged_points
SELECT
    *,
    EXISTS (
        SELECT 1
        FROM ride_points p
        JOIN merged_points USING (upload_id, file_name, point_seq)
        WHERE from_inbox AND p.rider = s.rider AND p.ride_date IS NOT DISTINCT FROM s.ride_date
    ) AS from_inbox
FROM trial_daily_summary s
