-- uses: encoder_fields, encoder_headers
SELECT file_id, row_seq, col_seq, clean_header AS header, try_cast(text AS DOUBLE) AS value
FROM encoder_fields
JOIN encoder_headers USING (file_id, col_seq)
WHERE row_seq > 5
    AND clean_header <> 'x'
    AND regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
