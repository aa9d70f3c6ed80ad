-- uses: eligible_weigh_ins, newest_weigh_ins
SELECT
    entry_id,
    user_id,
    weighed_on,
    weight AS weight_kg,
    median(weight) OVER (PARTITION BY user_id) AS median_kg,
    entry_id IN (SELECT entry_id FROM newest_weigh_ins) AS is_latest
FROM eligible_weigh_ins
QUALIFY round(weight / median_kg, 6) NOT BETWEEN 0.8 AND 1.2
