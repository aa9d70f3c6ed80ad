-- uses: select_range
SELECT
    panel_id,
    try_cast(
        regexp_extract(COLUMNS(* EXCLUDE (panel_id)), '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$')
        AS DOUBLE
    )
FROM select_range
