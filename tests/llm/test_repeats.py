import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pulsefold.llm import queries, repeats
from pulsefold.llm.batches import lengths_to_offsets
from pulsefold.llm.repeats import anchors, remove_repeated_substrings
from pulsefold.llm.repeats.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.builders import sort_nulls_first, rows
from tests.llm.corpus import (
    generate_text,
    read_table_columns,
    texts,
    with_conflicting_columns,
)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 3), max_size=25),
    st.integers(1, 6),
    st.sampled_from(["u1", "u2"]),
)
def test_suffix_array_and_lcp_match_naive_sort(pattern, repeat_count, dtype):
    symbols = [*pattern * repeat_count, 0]
    suffix_array = build_suffix_array(np.array(symbols, dtype))
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    predecessors, lcp = compute_permuted_lcp(np.array(symbols, dtype), suffix_array)
    for prev_start, start in zip(suffix_array, suffix_array[1:]):
        common_prefix = os.path.commonprefix([symbols[prev_start:], symbols[start:]])
        assert (predecessors[start], lcp[start]) == (prev_start, len(common_prefix))


def test_each_window_is_in_one_segment_and_equal_windows_share_anchor(monkeypatch):
    monkeypatch.setattr(anchors, "_CHUNK", 50)
    rng = random.Random(0)
    parts = [
        bytes(rng.choices(b"ab", k=rng.choice([0, 5, 9, 10, 200]))) for _ in range(40)
    ]
    data = b"".join(parts)
    offsets = lengths_to_offsets([len(part) for part in parts])
    segments = anchors.split_into_segments(np.frombuffer(data, np.uint8), offsets, 9, 4)
    windows = [
        (pos, key)
        for _, start, end, key in zip(*segments)
        for pos in range(start, end - 8)
    ]
    expected = [
        pos for start, end in zip(offsets, offsets[1:]) for pos in range(start, end - 8)
    ]
    assert [pos for pos, _ in windows] == expected
    content_anchor_pairs = {(data[pos : pos + 9], anchor) for pos, anchor in windows}
    assert len(content_anchor_pairs) == len(
        {content for content, _ in content_anchor_pairs}
    )


def reference_remove_repeats(records: list[tuple], window: int) -> list[tuple]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in records]
    counts = Counter(
        d[pos : pos + window] for _, d in encoded for pos in range(len(d) - window + 1)
    )
    results = []
    for doc_id, data in encoded:
        removed_mask = np.zeros(len(data), bool)
        for pos in range(len(data) - window + 1):
            if counts[data[pos : pos + window]] > 1:
                removed_mask[pos : pos + window] = True
        span_count = int((np.diff(removed_mask.astype(int), prepend=0) == 1).sum())
        results.append(
            (
                doc_id,
                len(data),
                span_count,
                np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
            )
        )
    return sort_nulls_first(results)


def run_remove_repeats(documents, **options) -> list[tuple]:
    return rows(
        remove_repeated_substrings(documents, **options),
        "doc_id",
        "n_bytes",
        F.size("spans"),
        "kept",
    )


@pytest.mark.parametrize("crowd", [1, 10**6], ids=["crowded", "uncrowded"])
def test_dense_repeats_match_reference(spark, crowd):
    rng = random.Random(2)
    records = [
        (n, "".join(rng.choices("abé", k=rng.randint(0, 90)))) for n in range(120)
    ]
    expected = reference_remove_repeats(records, 12)
    assert run_remove_repeats(texts(spark, records), window=12, crowd=crowd) == expected
    assert any(span_count > 1 for _, _, span_count, _ in expected)


def test_large_near_duplicate_group_yields_few_spans_per_document(spark, monkeypatch):
    rng = random.Random(3)
    words = generate_text(3, 100).split()
    original_merge = repeats._merged
    span_counts = []

    def make_near_duplicate(doc_id: int) -> str:
        index = rng.randrange(len(words))
        return " ".join([*words[:index], f"{doc_id}x{doc_id}", *words[index + 1 :]])

    def merge_spy(spans_df):
        span_counts.append(spans_df.count())
        return original_merge(spans_df)

    monkeypatch.setattr(repeats, "_merged", merge_spy)
    records = [(n, make_near_duplicate(n)) for n in range(2000)]
    assert run_remove_repeats(texts(spark, records)) == reference_remove_repeats(
        records, 200
    )
    assert len(span_counts) > 1 and span_counts[-1] < 12 * len(records)


def test_edge_case_rows_and_window_boundaries(spark):
    passage = generate_text(1, 80)[:200]
    split_passage = generate_text(2, 80)[:200]
    records = [
        (1, None),
        (2, ""),
        (3, f"<{passage}>"),
        (None, f"[{passage}]"),
        (4, f"({passage[:199]})"),
        (5, split_passage[:100]),
        (6, split_passage[100:]),
        (7, split_passage),
        (8, "x" * 200),
        (9, "y" * 201),
        *[(10, generate_text(3, 70))] * 2,
        *[(10, "short")] * 2,
        (11, generate_text(4, 20_000) + generate_text(4, 100) + " the same" * 3000),
    ]
    documents = with_conflicting_columns(texts(spark, records))
    actual = run_remove_repeats(documents)
    assert actual == reference_remove_repeats(records, 200)
    assert [row[3] for row in actual if row[0] in (None, 3, 8, 9)] == [
        b"[]",
        b"<>",
        b"x" * 200,
        b"",
    ]
    assert run_remove_repeats(documents.limit(0)) == []


def test_repeated_passages_query_matches_reference(spark, small_data_dir):
    reference_rows = reference_remove_repeats(
        read_table_columns(small_data_dir, "documents", "doc_id", "text"), 200
    )
    assert rows(queries.repeated_passages(spark, small_data_dir)) == [
        (
            doc_id,
            size,
            size - len(retained),
            span_count,
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, span_count, retained in reference_rows
    ]
