-- uses: lab_values
SELECT
    panel_id, test, value_numeric,
    if(value_numeric IS NULL, NULL, ltrim(value_text, '<>')) AS printed
FROM lab_values
