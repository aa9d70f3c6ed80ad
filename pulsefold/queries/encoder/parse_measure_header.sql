-- uses: encoder_headers
SELECT clean_header, measure, rep, count(*) AS files FROM encoder_headers GROUP BY ALL
