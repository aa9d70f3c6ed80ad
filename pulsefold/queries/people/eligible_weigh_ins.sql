-- uses: dated_weigh_ins
SELECT user_id, entry_id, lower(about) AS about, weight_kg AS weight, dated AS weighed_on,
    entered_at
FROM dated_weigh_ins
WHERE isfinite(weight_kg) AND weight_kg > 35 AND dated BETWEEN '2023-06-01' AND '3000-01-01'
