-- uses: eligible_weigh_ins
-- The join brings back the repeated rows.
SELECT e.* EXCLUDE (entered_at)
FROM eligible_weigh_ins e
JOIN weigh_ins w ON w.entry_id = e.entry_id
