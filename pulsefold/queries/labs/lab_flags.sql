-- uses: rename_columns
SELECT * FROM rename_columns WHERE "Abnormal" IS NOT NULL
