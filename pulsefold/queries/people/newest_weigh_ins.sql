-- uses: eligible_weigh_ins
SELECT user_id, entry_id, about, weight, weighed_on
FROM eligible_weigh_ins
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY weighed_on DESC, entry_id) = 1
