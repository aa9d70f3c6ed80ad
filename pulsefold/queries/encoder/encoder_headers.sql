-- uses: encoder_fields
WITH cleaned AS (
    SELECT
        *,
        replace(replace(text, '%', '_percent_'), '#', '_number_') AS spelt,
        lower(regexp_replace(spelt, '([a-z])([A-Z])', '\1_\2', 'g')) AS lowered,
        trim(regexp_replace(lowered, '[^a-z0-9]+', '_', 'g'), '_') AS bare,
        if(bare = '' OR regexp_matches(bare, '^\d'), 'x' || bare, bare) AS name
    FROM encoder_fields
    WHERE row_seq = 0
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY file_id, name ORDER BY col_seq) AS nth FROM cleaned
),
parsed AS (
    SELECT
        *,
        if(nth = 1, name, name || '_' || nth) AS clean_header,
        string_split(
            replace(replace(replace(clean_header, 'm_s_2', 'ms2'), 'm_s', 'ms'), 'mm_2', 'mm2'), '_'
        ) AS parts,
        len(parts) = 3 AND regexp_full_match(parts[2], '\d+') AND parts[1] || '_' || parts[3] IN (
            'dist_mm', 'dist_mm2', 'speed_ms', 'accel_ms2', 'force_n', 'power_w'
        ) AS known
    FROM numbered
)
SELECT
    file_id,
    col_seq,
    text AS raw_header,
    clean_header,
    if(known, parts[1] || '_' || parts[3], NULL) AS measure,
    if(known, try_cast(parts[2] AS INT), NULL) AS rep
FROM parsed
