-- uses: feed_layouts
SELECT
    *,
    CASE
        WHEN regexp_full_match(dated, '\d{4}-\d\d-\d\d') THEN try_strptime(dated, '%Y-%m-%d')
        WHEN regexp_full_match(dated, '\d\d-\d\d-\d{4}') THEN try_strptime(dated, '%d-%m-%Y')
    END::DATE AS week_start
FROM (
    SELECT *, unnest(regexp_extract(file_name, '^(.*)_appts_(.*)\.csv$', ['feed', 'dated']))
    FROM booking_files
)
JOIN feed_layouts USING (feed)
WHERE week_start IS NOT NULL
