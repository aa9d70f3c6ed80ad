-- uses: usable_feed_files
WITH lines AS (
    SELECT
        * EXCLUDE (records, csv_text),
        unnest(records) AS cells,
        generate_subscripts(records, 1) - 1 AS row_seq
    FROM usable_feed_files
),
fields AS (
    SELECT
        *,
        nullif(nullif(cell, ''), 'NA') AS value,
        CASE
            WHEN name = surname_header THEN 'surname'
            WHEN name = practitioner_header THEN 'practitioner'
            WHEN feed = 'rehab-planning' THEN CASE name
                WHEN 'Date' THEN 'dates'
                WHEN 'Start Time' THEN 'start_time'
                WHEN 'Finish Time' THEN 'end_time'
                WHEN 'Is Dancer' THEN 'is_dancer'
            END
            WHEN name IN ('start_date', 'start_time', 'end_date', 'end_time') THEN name
        END AS role
    FROM (
        SELECT * EXCLUDE (header, cells), unnest(header) AS name, unnest(cells) AS cell FROM lines
    )
    WHERE row_seq > 0
)
SELECT
    file_id, row_seq, site_id, feed, week_start,
    max(value) FILTER (role = 'surname') AS surname,
    max(value) FILTER (role = 'practitioner') AS practitioner,
    max(value) FILTER (role IN ('start_date', 'dates')) AS start_date,
    max(value) FILTER (role = 'start_time') AS start_time,
    max(value) FILTER (role IN ('end_date', 'dates')) AS end_date,
    max(value) FILTER (role = 'end_time') AS end_time,
    max(value) FILTER (role = 'is_dancer') IN ('TRUE', 'True', 'true', 'T') AS is_dancer,
    string_agg(name || '=' || value, '|' ORDER BY name || '=' || value)
        FILTER (role IS NULL) AS extras
FROM fields
GROUP BY ALL
