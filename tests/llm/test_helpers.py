import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pulsefold.llm.batches import (
    Tokens,
    get_string_buffers,
    chunk_by_size,
    rebatch_by_group,
)
from pulsefold.llm.columns import merge_spans
from tests.builders import make_df, collect_tuples


@settings(deadline=None, database=None)
@given(st.lists(st.text("aé \t\n\x0b\x0c\r\x1c\x85\xa0\x00", max_size=8), max_size=6))
def test_tokens_split_on_ascii_whitespace_only(values):
    tokens = Tokens.of(pa.array(["skipped", *values])[1:])
    actual = list(zip(tokens.text, tokens.distinct.take(tokens.index).to_pylist()))
    expected_words = [text.encode().split() for text in values]
    assert actual == [
        (n, word.decode()) for n, words in enumerate(expected_words) for word in words
    ]
    assert tokens.spelled_out().split("\n")[1:] == tokens.distinct.to_pylist()


def test_get_string_buffers_handles_sliced_array():
    data, offsets = get_string_buffers(pa.array([b"ab", b"", b"cde", b"f"])[1:3])
    assert (data.tobytes(), offsets.tolist()) == (b"cde", [0, 0, 3])


def test_chunk_by_size_covers_all_rows_and_isolates_oversized_row():
    chunks = list(chunk_by_size(np.array([2, 2, 9, 0, 1, 3, 1]), 4))
    assert chunks == [slice(0, 2), slice(2, 3), slice(3, 6), slice(6, 7)]


def test_rebatch_by_group_keeps_each_group_in_one_batch():
    batches = [
        pa.record_batch({"key": pa.array(k, pa.int64())})
        for k in ([1, 2], [], [2], [2, 3])
    ]
    rebatched_keys = [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key")
    ]
    assert rebatched_keys == [[1], [2, 2, 2], [3]]


def test_merge_spans_merges_overlapping_and_adjacent_spans(spark):
    rng = random.Random(0)
    cases = [
        [
            (start, start + rng.randint(1, 5))
            for start in rng.choices(range(30), k=size % 9)
        ]
        for size in range(60)
    ]
    df = make_df(
        spark, "spans array<struct<start: int, end: int>>", [(case,) for case in cases]
    )
    for case, (merged,) in zip(
        cases, collect_tuples(df, merge_spans(F.col("spans"))), strict=True
    ):
        covered = {pos for start, end in case for pos in range(start, end)}
        starts, inclusive_ends = (
            sorted(p for p in covered if p + step not in covered) for step in (-1, 1)
        )
        assert [(span["start"], span["end"] - 1) for span in merged] == list(
            zip(starts, inclusive_ends)
        )
