-- uses: encoder_fields, encoder_headers
-- The sample cells as numbers, under their column's header.
SELECT
    *,
    if(regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), text::DOUBLE, NULL)
        AS value
FROM encoder_fields
JOIN (
    SELECT *
    FROM encoder_headers
    QUALIFY measure IS NULL OR col_seq = min(col_seq) OVER (PARTITION BY file_id, measure, rep)
) USING (file_id, col_seq)
WHERE row_seq > 5
