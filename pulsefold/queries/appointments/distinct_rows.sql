-- uses: resolve_surname
SELECT DISTINCT * FROM resolve_surname
