-- uses: filter_flagged
SELECT * FROM filter_flagged
