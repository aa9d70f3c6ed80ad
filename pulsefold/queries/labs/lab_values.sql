-- uses: panel_results
-- Rounding is done on the digits, as whole hundredths, because DuckDB's round_even uses doubles.
WITH long AS (
    SELECT
        panel_id,
        reg_no,
        unnest(tests) AS test,
        generate_subscripts(tests, 1) AS test_seq,
        unnest(results) AS result
    FROM panel_results
    WHERE reg_no IS NOT NULL
),
split AS (
    SELECT
        *,
        regexp_extract(
            result, '^([<>]?) *(-?)(\d*)\.?(\d{0,2})(\d*) *$',
            ['sign', 'minus', 'whole', 'cents', 'rest']
        ) AS part
    FROM long
),
rounded AS (
    SELECT
        *,
        if(part.whole || part.cents <> '', (part.whole || rpad(part.cents, 2, '0'))::HUGEINT, NULL)
            AS cut,
        rtrim(part.rest, '0') AS rest,
        cut + (rest > '5' OR (rest = '5' AND cut % 2 = 1))::INT AS cents,
        if(cents = 0, '', part.minus) || (cents // 100) || '.'
            || lpad((cents % 100)::VARCHAR, 2, '0') AS digits
    FROM split
)
SELECT
    panel_id,
    test,
    test_seq,
    reg_no,
    result,
    try_cast(regexp_replace(result, '[^0-9.-]', '', 'g') AS DOUBLE) AS result_numeric,
    digits::DOUBLE AS value_numeric,
    coalesce(part.sign || regexp_replace(digits, '\.00$|0$', ''), result) AS value_text
FROM rounded
