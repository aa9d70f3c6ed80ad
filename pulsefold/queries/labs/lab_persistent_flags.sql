-- uses: lab_amendments_merge, lab_results
WITH states AS (
    SELECT
        m.*,
        state,
        row_number() OVER (PARTITION BY reg_no, test ORDER BY date_time_received DESC) AS from_end,
        row_number()
            OVER (PARTITION BY reg_no, test, state ORDER BY date_time_received DESC) AS in_state
    FROM lab_amendments_merge m
    LEFT JOIN (
        SELECT panel_id, test, max(abnormal) AS state
        FROM lab_results
        WHERE abnormal IN ('Low', 'High')
        GROUP BY ALL
    ) USING (panel_id, test)
    WHERE result_numeric IS NOT NULL
)
SELECT
    reg_no,
    test,
    min(date_time_received) AS first_received,
    max(date_time_received) AS last_received,
    state AS abnormal,
    count(*) AS samples,
    if(state = 'Low', min(result_numeric), max(result_numeric)) AS worst_value,
    min(from_end) = 1 AS ongoing
FROM states
WHERE state IS NOT NULL
GROUP BY reg_no, test, state, from_end - in_state
HAVING samples >= 2
