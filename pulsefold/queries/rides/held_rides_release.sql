-- uses: ride_points, eligible_weigh_ins
-- Every ride is tried at its arrival and at each later entry of anyone who ever had its name.
WITH rides AS (
    SELECT upload_id, file_name, about, max(t.arrived_at) AS arrived_at, count(*) AS points,
        avg(p.watts) AS watts
    FROM ride_points p
    JOIN (SELECT * FROM trackpoints) t USING (upload_id, file_name, point_seq)
    GROUP BY ALL
),
holders AS (SELECT DISTINCT about, user_id FROM eligible_weigh_ins),
instants AS (
    SELECT DISTINCT r.*, greatest(r.arrived_at, w.entered_at) AS published_at
    FROM rides r JOIN holders USING (about) JOIN eligible_weigh_ins w USING (user_id)
),
known AS (
    SELECT i.*, w.user_id, w.weight, w.about AS known_as
    FROM instants i
    JOIN holders h USING (about)
    JOIN eligible_weigh_ins w ON w.user_id = h.user_id AND w.entered_at <= i.published_at
    QUALIFY row_number() OVER (
        PARTITION BY upload_id, file_name, published_at, w.user_id
        ORDER BY weighed_on DESC, entry_id
    ) = 1
),
published AS (
    SELECT upload_id, file_name, user_id, published_at, weight
    FROM known
    WHERE known_as = about
    QUALIFY published_at = min(published_at) OVER (PARTITION BY upload_id, file_name)
)
SELECT
    upload_id, file_name, user_id,
    CASE
        WHEN user_id IS NULL THEN 'held' WHEN published_at = arrived_at THEN 'on_arrival'
        ELSE 'released'
    END AS status,
    arrived_at, published_at, weight,
    if(user_id IS NULL, 0, points) AS samples,
    watts / weight AS avg_watts_kg
FROM rides LEFT JOIN published USING (upload_id, file_name)
