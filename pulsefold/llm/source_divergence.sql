WITH labelled AS (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang,
        coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS MATERIALIZED (
    SELECT document, lang, source,
        unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM labelled
), kept AS (
    SELECT lang, term, count(*) AS n FROM uses GROUP BY ALL HAVING count(DISTINCT document) >= 3
), lang_shares AS (
    SELECT lang, term, 1 + 1000000000::HUGEINT * (n + 1) // sum(n + 1) OVER (PARTITION BY lang) AS q
    FROM kept
), sources AS (
    SELECT DISTINCT lang, source FROM labelled
), counted AS (
    SELECT lang, source, term, q, coalesce(n, 0) AS n
    FROM sources JOIN lang_shares USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL) USING (lang, source, term)
), shares AS MATERIALIZED (
    SELECT *, 1 + 1000000000::HUGEINT * (n + 1) // sum(n + 1) OVER (PARTITION BY lang, source) AS p
    FROM counted
), pair_values AS (
    SELECT lang, a.source, b.source AS item, (a.p - b.p) * (a.p - b.p) // b.p AS value
    FROM shares a JOIN shares b USING (lang, term)
    UNION ALL
    SELECT lang, a.source, b.source, 0 FROM sources a JOIN sources b USING (lang)
), parts AS (
    SELECT lang, source, 'pair' AS part, item, sum(value) AS value
    FROM pair_values WHERE source <> item GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM parts
QUALIFY part = 'pair' OR rank <= 200
