-- Patterns stand in for an XML parser: a document counts as well-formed if its root is closed.
WITH documents AS (
    SELECT upload_id, file_name, regexp_replace(xml_text, '(</?)\w+:', '\1', 'g') AS body
    FROM ride_files
    WHERE regexp_matches(xml_text, '</(\w+:)?TrainingCenterDatabase>\s*$')
),
elements AS (
    SELECT upload_id, file_name, unnest(found) AS element,
        generate_subscripts(found, 1) AS point_seq
    FROM (
        SELECT *,
            regexp_extract_all(body, '(?s)<Trackpoint\s*/>|<Trackpoint\b.*?</Trackpoint>') AS found
        FROM documents
    )
),
fields AS (
    SELECT
        *,
        trim(regexp_extract(element, '<Time>([^<]*)', 1)) AS stamp,
        [
            if(isfinite(try_cast(text AS DOUBLE)), try_cast(text AS DOUBLE), NULL)
            FOR text IN [
                regexp_extract(element, '<DistanceMeters>([^<]*)', 1),
                regexp_extract(element, '<Value>([^<]*)', 1),
                regexp_extract(element, '<Cadence>([^<]*)', 1),
                regexp_extract(element, '<Speed>([^<]*)', 1),
                regexp_extract(element, '<Watts>([^<]*)', 1)
            ]
        ] AS numbers
    FROM elements
)
SELECT
    upload_id,
    file_name,
    point_seq,
    try_cast(if(regexp_matches(stamp, 'T.*[Z+-]'), stamp, stamp || 'Z') AS TIMESTAMPTZ)
        AS point_time,
    numbers[1] AS distance_meters,
    numbers[2] AS heart_rate,
    numbers[3] AS cadence,
    numbers[4] AS speed,
    numbers[5] AS watts
FROM fields
