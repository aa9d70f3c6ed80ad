-- uses: filter_plausible
SELECT *
FROM filter_plausible
QUALIFY rank() OVER (PARTITION BY user_id ORDER BY weighed_on DESC) = 1
