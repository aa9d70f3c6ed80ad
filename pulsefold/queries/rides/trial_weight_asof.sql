-- uses: ride_points, latest_weights, eligible_weigh_ins
WITH rides AS (
    SELECT upload_id, file_name, about, started_at::DATE AS ride_day, avg(watts) AS avg_watts
    FROM ride_points
    WHERE started_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    upload_id, file_name, w.user_id, ride_day, e.weighed_on,
    e.weight AS weight_then, w.weight AS weight_latest, avg_watts,
    avg_watts / e.weight AS watts_kg_then, avg_watts / w.weight AS watts_kg_latest
FROM rides r
JOIN latest_weights w ON w.about = r.about
LEFT JOIN eligible_weigh_ins e ON e.user_id = w.user_id AND e.weighed_on <= ride_day
QUALIFY row_number() OVER (
    PARTITION BY upload_id, file_name, w.user_id ORDER BY e.weighed_on DESC, e.entry_id
) = 1
