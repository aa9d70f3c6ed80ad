import operator
import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pulsefold.llm import queries
from pulsefold.llm.divergence import (
    DivergenceConfig,
    compute_source_divergence,
    runs,
    scaled_frequency,
)
from tests.builders import make_df, sort_nulls_first, rows
from tests.comparison import assert_same_table
from tests.llm.corpus import generate_text, with_conflicting_columns

SCHEMA = "lang string, source string, text string"


def extract_terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_divergence(records: list[tuple], top: int = 200) -> list[tuple]:
    """Compute divergence by brute force, comparing each vocabulary term's frequency per source."""
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in records:
        term_counts[lang or ""][source or ""].update(extract_terms(text))
        doc_freqs[lang or ""].update(set(extract_terms(text)))

    def smoothed_frequencies(counts: Counter, vocab: list[str]) -> dict[str, int]:
        total = sum(counts[term] + 1 for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocab}

    results = []
    for lang, source_counts in term_counts.items():
        vocab = [term for term, doc_freq in doc_freqs[lang].items() if doc_freq >= 3]
        lang_freqs = smoothed_frequencies(sum(source_counts.values(), Counter()), vocab)
        source_freqs = {
            source: smoothed_frequencies(counts, vocab)
            for source, counts in source_counts.items()
        }
        for source, p in source_freqs.items():
            pair_scores = {
                s: sum((p[t] - q[t]) ** 2 // q[t] for t in vocab)
                for s, q in source_freqs.items()
            }
            del pair_scores[source]
            overrepresented = [
                t for t in vocab if source_counts[source][t] and p[t] > lang_freqs[t]
            ]
            term_scores = {
                t: (p[t] - lang_freqs[t]) ** 2 // lang_freqs[t] for t in overrepresented
            }
            for part, scores, limit in (
                ("pair", pair_scores, None),
                ("term", term_scores, top),
            ):
                ranked = sorted(
                    scores.items(), key=lambda item: (-item[1], item[0].encode())
                )[:limit]
                results += [
                    (lang, source, part, *item, rank)
                    for rank, item in enumerate(ranked, 1)
                ]
    return sort_nulls_first(results)


def generate_records(count: int) -> list[tuple]:
    rng = random.Random(count)
    langs = ["a", "a b", "a\0"]
    sources = ["hot"] * 6 + [f"s{n}" for n in range(12)]
    return [
        (
            rng.choice(langs),
            rng.choice(sources),
            generate_text(n, rng.randint(0, 40), "de"),
        )
        for n in range(count)
    ]


def test_merged_spill_runs_match_reference_counts(monkeypatch):
    monkeypatch.setattr(runs, "_PAGE_TERMS", 7)
    monkeypatch.setattr(runs, "_TERMS_AT_ONCE", 90)
    records = generate_records(300)
    batches = pa.table(
        list(map(list, zip(*records))), ["lang", "source", "text"]
    ).to_batches(20)
    pages = pa.Table.from_batches(
        runs.spill_runs(batches, shards=2, block_bytes=100_000)
    )
    first_keys = [
        f"{p['lang']} {p['entries'][0]['term']}".encode() for p in pages.to_pylist()
    ]
    sorted_pages = pages.take(sorted(range(len(pages)), key=first_keys.__getitem__))
    index = pa.Table.from_batches(
        runs.merge_runs(sorted_pages.to_batches(31), min_documents=2)
    )

    term_counts = defaultdict(Counter)
    doc_freqs = Counter()
    for lang, source, text in records:
        doc_freqs.update({(lang, term) for term in extract_terms(text)})
        for term in extract_terms(text):
            term_counts[lang, term][source] += 1
    actual = [
        (
            page["lang"],
            entry["term"],
            entry["documents"],
            sorted(zip(entry["sources"], entry["counts"])),
        )
        for page in index.to_pylist()
        for entry in page["entries"]
    ]
    assert sum(pages["n_terms"].to_pylist()) > 1.3 * len(doc_freqs)
    assert sorted(actual) == sorted(
        (*key, n, sorted(term_counts[key].items()))
        for key, n in doc_freqs.items()
        if n >= 2
    )


def test_divergence_matches_brute_force_reference(spark):
    records = generate_records(900)
    result_df = compute_source_divergence(
        make_df(spark, SCHEMA, records), DivergenceConfig(top_terms=25, block_bytes=1)
    )
    assert rows(result_df) == reference_divergence(records, top=25)


def test_scaled_frequency_is_exact_for_large_counts(spark):
    cases = [(10**14 + 7, 3 * 10**14 + 1), (0, 10**15), (10**15 - 1, 10**15), (2, 7)]
    expected = [1 + 10**9 * (count + 1) // total for count, total in cases]
    assert scaled_frequency(*np.array(cases).T, operator.floordiv).tolist() == expected
    result_df = make_df(spark, "n long, total long", cases).select(
        scaled_frequency(F.col("n"), F.col("total"))
    )
    assert rows(result_df) == sort_nulls_first(zip(expected))


def test_handles_edge_case_rows_and_empty_input(spark):
    records = [
        *[(None, None, "Äb ÄB äb it's x1y_z [a`b]\x7f\xa0😀 ￿")] * 3,
        ("", "", "tie b tie a"),
        ("", "silent", None),
        ("", "long", "b " * 1_000_000 + "q" * 100_000),
        *[("rare", "one", "just once"), ("rare", "two", ""), ("rare", "three", "123")],
        *[("lone", "only", "same same")] * 3,
    ]
    documents_df = with_conflicting_columns(make_df(spark, SCHEMA, records))
    assert rows(compute_source_divergence(documents_df)) == reference_divergence(
        records
    )
    assert rows(compute_source_divergence(documents_df.limit(0))) == []


def test_source_divergence_matches_duckdb(spark, data_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = conn.sql(queries.SOURCE_DIVERGENCE_SQL).to_arrow_table()
    assert_same_table(queries.source_divergence(spark, data_dir).toArrow(), expected)
