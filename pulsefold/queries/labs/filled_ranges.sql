SELECT
    row_seq,
    replace(lower(last_value(r.test IGNORE NULLS) OVER (ORDER BY row_seq)), ' ', '_') AS test,
    last_value(r.units IGNORE NULLS) OVER (ORDER BY row_seq) AS units,
    if(isfinite(r.lower_ref_limit), r.lower_ref_limit, NULL) AS lower_ref_limit,
    if(isfinite(r.upper_ref_limit), r.upper_ref_limit, NULL) AS upper_ref_limit,
    comments,
    phase
FROM lab_ranges r
QUALIFY count(r.test) OVER (ORDER BY row_seq) > 0
