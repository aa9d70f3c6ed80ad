-- uses: lab_amendments_merge
SELECT
    reg_no,
    test,
    date_time_received,
    result_numeric,
    row_number() OVER in_order - 1 AS earlier_results,
    lag(result_numeric) OVER in_order AS previous_value,
    date_time_received::DATE - lag(date_time_received::DATE) OVER in_order AS days_since_previous,
    avg(result_numeric) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS earlier_mean,
    result_numeric / nullif(previous_value, 0) AS change_ratio
FROM lab_amendments_merge
WHERE result_numeric IS NOT NULL
WINDOW in_order AS (PARTITION BY reg_no, test ORDER BY date_time_received)
