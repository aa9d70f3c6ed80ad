-- uses: ride_points
-- By brute force: every pair of points in a ride, then the normal equations by Cramer's rule.
WITH complete AS (
    SELECT
        *,
        dense_rank() OVER (ORDER BY upload_id, file_name) AS ride,
        count(*) OVER (PARTITION BY upload_id, file_name) // 10 AS q
    FROM ride_points
    WHERE point_time IS NOT NULL AND watts IS NOT NULL
),
reaches AS (
    SELECT
        a.ride,
        a.point_seq,
        a.elapsed_us,
        list_sort(list(abs(b.elapsed_us - a.elapsed_us)))[a.q] AS h
    FROM complete a
    JOIN complete b USING (ride)
    GROUP BY a.ride, a.point_seq, a.elapsed_us, a.q
),
neighbours AS (
    SELECT
        ride,
        a.point_seq,
        (b.elapsed_us - a.elapsed_us) / h AS u,
        pow(1 - pow(abs(u), 3), 3) AS w,
        b.watts AS y
    FROM reaches a
    JOIN complete b USING (ride)
    WHERE abs(b.elapsed_us - a.elapsed_us) < h
),
moments AS (
    SELECT
        ride, point_seq,
        sum(w) AS s0, sum(w * u) AS s1, sum(w * u ^ 2) AS s2, sum(w * u ^ 3) AS s3,
        sum(w * u ^ 4) AS s4, sum(w * y) AS t0, sum(w * u * y) AS t1, sum(w * u ^ 2 * y) AS t2
    FROM neighbours
    GROUP BY ALL
    HAVING count(DISTINCT u) >= 3
),
fits AS (
    SELECT
        upload_id, file_name, point_seq,
        (t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2))
        / (s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2)) AS fit
    FROM moments
    JOIN complete USING (ride, point_seq)
)
SELECT upload_id, file_name, point_seq, time_secs, fit AS smoothed_watts
FROM ride_points
LEFT JOIN fits USING (upload_id, file_name, point_seq)
