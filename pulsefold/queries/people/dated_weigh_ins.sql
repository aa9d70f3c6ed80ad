-- Distinct weigh-ins with their date read.
SELECT DISTINCT
    *,
    try_strptime(regexp_extract(start_date, '^\d{1,2}/\d{1,2}/\d{4}'), '%d/%m/%Y')::DATE AS dated
FROM weigh_ins
