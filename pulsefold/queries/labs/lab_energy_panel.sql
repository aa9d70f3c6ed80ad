-- uses: lab_amendments_merge
SELECT
    reg_no,
    max(result_numeric) FILTER (test = 'ferritin') AS ferritin,
    max(result_numeric) FILTER (test = 'free_t4') AS free_t4,
    max(result_numeric) FILTER (test = 'lh') AS lh,
    max(result_numeric) FILTER (test = 'testosterone') AS testosterone,
    max(result_numeric) FILTER (test = 'fsh') AS fsh,
    max(result_numeric) FILTER (test = 'oestradiol') AS oestradiol,
    count(*) AS markers,
    min(date_time_received) AS oldest_received,
    max(date_time_received) AS newest_received
FROM (
    SELECT *
    FROM lab_amendments_merge
    WHERE result_numeric IS NOT NULL
        AND test IN ('ferritin', 'free_t4', 'lh', 'testosterone', 'fsh', 'oestradiol')
    QUALIFY row_number() OVER (PARTITION BY reg_no, test ORDER BY date_time_received DESC) = 1
)
GROUP BY ALL
