-- uses: named_feed_files
SELECT *, records[1] AS header
FROM (
    SELECT
        *,
        [
            [
                if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
            ]
            FOR line IN regexp_extract_all(ltrim(csv_text, chr(65279)), '(?:"[^"]*"|[^"\r\n])+')
        ] AS records
    FROM named_feed_files
)
WHERE list_has_all(records[1], [surname_header, practitioner_header])
