-- uses: dated_people
WITH RECURSIVE links AS (
    SELECT DISTINCT a.user_id AS one, b.user_id AS other
    FROM dated_people a
    JOIN dated_people b ON lower(a.about) = lower(b.about) AND a.born = b.born
),
reachable AS (
    SELECT user_id, user_id AS reached FROM people
    UNION
    SELECT user_id, other FROM reachable JOIN links ON one = reached
)
SELECT
    user_id,
    min(reached) AS cluster_id,
    count(*) OVER (PARTITION BY min(reached)) AS cluster_size
FROM reachable
GROUP BY user_id
