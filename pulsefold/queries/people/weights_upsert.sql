-- uses: eligible_weigh_ins, newest_weigh_ins
WITH earlier AS (
    SELECT *
    FROM eligible_weigh_ins
    WHERE entered_at < TIMESTAMPTZ '2024-04-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY weighed_on DESC, entry_id) = 1
)
SELECT
    n.*,
    CASE
        WHEN e.entry_id IS NULL THEN 'inserted'
        WHEN e.entry_id = n.entry_id THEN 'unchanged'
        ELSE 'updated'
    END AS action,
    e.weight AS previous_weight
FROM newest_weigh_ins n
LEFT JOIN earlier e ON e.user_id = n.user_id
