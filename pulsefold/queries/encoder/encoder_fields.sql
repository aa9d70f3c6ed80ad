-- Every field of every export, with line 0 as the header.
WITH lines AS (
    SELECT
        file_id,
        regexp_extract_all(unnest(texts) || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fields,
        generate_subscripts(texts, 1) - 1 AS row_seq
    FROM (
        SELECT file_id, regexp_extract_all(ltrim(csv_text, chr(65279)), '[^\r\n]+') AS texts
        FROM encoder_files
    )
)
SELECT file_id, row_seq, col_seq,
    if(field LIKE '"%', replace(field[2:-2], '""', '"'), field) AS text
FROM (
    SELECT file_id, row_seq, unnest(fields) AS field, generate_subscripts(fields, 1) AS col_seq
    FROM lines
)
