-- uses: lab_values
SELECT
    reg_no,
    make_timestamp(epoch_us(p.date_time_received)) AS date_time_received,
    test,
    last(result ORDER BY reported_at, panel_id) AS result,
    last(result_numeric ORDER BY reported_at, panel_id) AS result_numeric,
    last(panel_id ORDER BY reported_at, panel_id) AS panel_id,
    first(result ORDER BY reported_at, panel_id) AS first_result,
    count(*) AS reports,
    count(DISTINCT result) > 1 AS amended
FROM lab_values
JOIN lab_panels p USING (panel_id, reg_no)
WHERE result IS NOT NULL AND p.date_time_received IS NOT NULL
GROUP BY ALL
