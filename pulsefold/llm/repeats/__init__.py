"""Exact substring deduplication of a corpus, using one suffix array per shard.

Texts are split into overlapping segments, which are sharded by anchor (minimizer). All occurrences
of a window therefore land in the same shard, so no cross-shard merge is needed. Three optimisations
keep shards small without changing the result:

- Segments whose anchor occurs only once in the corpus cannot contain a repeat and are dropped.
- Identical segments are deduplicated by two 64-bit hashes and enter the shard once, with a count.
- Segments of a skewed anchor are split again with longer anchors, which spreads them over more
  shards. The recursion stops at an anchor one byte shorter than the window, where each anchor has
  at most 257^2 distinct segments.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsefold.llm.batches import (
    get_string_buffers,
    chunk_by_size,
    find_run_starts,
    chunk_texts,
    rebatch_by_group,
)
from pulsefold.llm.columns import (
    DOCUMENT_KEY,
    complement_spans,
    document_key_columns,
    merge_spans,
    span,
    utf8_bytes,
)
from pulsefold.llm.repeats.anchors import split_into_segments
from pulsefold.llm.repeats.suffix_array import compute_permuted_lcp, build_suffix_array
from pulsefold.llm.sieve import sift
from pulsefold.operators.tuning import repartition_for_fan_out, spread
from pulsefold.workspace import materialize, materialize_with_cleanup

_SEGMENT_KEY = ["anchor", "digest"]
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"

# Target bytes of text per suffix array, and of stored segments per task (a few seconds of work).
_SHARD_BYTES = 1 << 20
_TASK_BYTES = 4 << 20

# Reserved symbols in a shard's text. Byte values are shifted above these two.
_SENTINEL, _SEPARATOR = 0, 1


def remove_repeated_substrings(
    documents: DataFrame, window: int = 200, crowd: int = 256
) -> DataFrame:
    """Remove every byte covered by a `window`-byte substring that occurs more than once.

    Reads `doc_id` and `text`, and returns one row per input row with `doc_id`, `n_bytes`, the
    removed byte ranges as `spans`, and the remaining bytes as `kept`. All occurrences are removed,
    including the first, even if they overlap or are in the same text. A span can end in the middle
    of a character, so `kept` is binary.

    Null text is treated as empty, and text shorter than `window` bytes is unchanged. Duplicate
    rows count as repeats. `crowd` is the skew threshold: an anchor with more distinct segments
    than this is split further, which does not affect the result.
    """
    if window < 1:
        raise ValueError("The window must have at least one byte")
    texts = spread(documents.select("doc_id", "text")).select(
        "doc_id", *document_key_columns(), utf8_bytes("text").alias("bytes")
    )

    def compute_spans_per_text() -> DataFrame:
        weighted_texts = texts.select(
            *DOCUMENT_KEY, F.lit(1).cast("long").alias("copies"), "bytes"
        )
        return _merged(
            _find_repeated_spans(weighted_texts, window, max(1, window * 2 // 5), crowd)
        )

    repeated_spans = materialize_with_cleanup(
        documents.sparkSession, compute_spans_per_text
    )
    texts_with_spans = texts.join(repeated_spans, DOCUMENT_KEY, "left").withColumns(
        {
            "n_bytes": F.length("bytes"),
            "spans": F.coalesce("spans", F.array().cast(_SPANS_SCHEMA)),
        }
    )
    retained_slices = F.transform(
        complement_spans(F.col("spans"), F.col("n_bytes")), _slice_bytes
    )
    retained_bytes = F.array_join(retained_slices.cast("array<string>"), "").cast(
        "binary"
    )
    return texts_with_spans.select(
        "doc_id", "n_bytes", "spans", retained_bytes.alias("kept")
    )


def _slice_bytes(stretch: Column) -> Column:
    return F.substring("bytes", stretch["start"] + 1, stretch["end"] - stretch["start"])


def _merged(found: DataFrame) -> DataFrame:
    spans = F.collect_set(span(F.col("start"), F.col("end"))).alias("spans")
    return (
        found.groupBy(*DOCUMENT_KEY)
        .agg(spans)
        .withColumn("spans", merge_spans(F.col("spans")))
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor_bytes: int, crowd: int
) -> DataFrame:
    """Return the key, `start` and `end` of spans that cover the repeated windows of `texts`."""
    spark = texts.sparkSession
    segments = materialize_with_cleanup(
        spark, lambda: _find_candidate_segments(texts, window, anchor_bytes)
    )
    distinct_segments = materialize_with_cleanup(
        spark, lambda: _deduplicate_segments(texts, segments, crowd)
    )
    next_anchor_bytes = window - max(1, (window - anchor_bytes) // 4)
    should_split = F.col("crowded") & F.lit(anchor_bytes < next_anchor_bytes)
    spans = materialize(_search_shards(distinct_segments.filter(~should_split), window))
    skewed = distinct_segments.filter(should_split).select(
        *_SEGMENT_KEY, "copies", "bytes"
    )
    if not skewed.isEmpty():
        # A segment is shorter than two windows, so each copy joins to at most one merged span.
        skewed_spans = _merged(
            _find_repeated_spans(
                skewed.toDF(*texts.columns), window, next_anchor_bytes, crowd
            )
        )
        spans = spans.union(
            materialize(skewed_spans.select(*DOCUMENT_KEY, F.inline("spans")))
        )
    relative_spans = spans.toDF(*_SEGMENT_KEY, "first", "last")
    return segments.join(relative_spans, _SEGMENT_KEY).select(
        *DOCUMENT_KEY,
        (F.col("start") + F.col("first")).alias("start"),
        (F.col("start") + F.col("last")).alias("end"),
    )


def _find_candidate_segments(
    texts: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return the offsets and hashes, but not the bytes, of segments whose anchor is repeated."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["bytes"]):
                yield _build_segment_metadata(batch[chunk], window, anchor_bytes)

    schema = (
        "id_key bigint, text_key bigint, copies bigint, start int, end int, "
        "anchor bigint, digest bigint"
    )
    segments = materialize(texts.mapInArrow(split_batches, schema))
    anchor_counts = segments.groupBy("anchor").agg(F.sum("copies").alias("uses"))
    return segments.join(
        materialize(anchor_counts.filter("uses > 1").select("anchor")), "anchor", "semi"
    )


def _build_segment_metadata(
    texts: pa.RecordBatch, window: int, anchor_bytes: int
) -> pa.RecordBatch:
    data, offsets = get_string_buffers(texts["bytes"])
    segments = split_into_segments(data, offsets, window, anchor_bytes)
    contents = map(
        data.data.__getitem__, map(slice, segments.start.data, segments.end.data)
    )
    digests = np.fromiter(map(xxhash.xxh3_64_intdigest, contents), np.uint64)
    return pa.record_batch(
        {
            **{
                name: texts[name].take(segments.text)
                for name in (*DOCUMENT_KEY, "copies")
            },
            "start": (segments.start - offsets[segments.text]).astype(np.int32),
            "end": (segments.end - offsets[segments.text]).astype(np.int32),
            "anchor": segments.anchor,
            "digest": digests.view(np.int64),
        }
    )


def _deduplicate_segments(
    texts: DataFrame, segments: DataFrame, crowd: int
) -> DataFrame:
    """Return each distinct segment with its total `copies` and the `bytes` of one occurrence."""
    location_aggs = [
        F.first(name).alias(name) for name in (*DOCUMENT_KEY, "start", "end")
    ]
    distinct_segments = materialize(
        segments.groupBy(*_SEGMENT_KEY).agg(
            F.sum("copies").alias("copies"), *location_aggs
        )
    )
    skewed_anchors = materialize(
        distinct_segments.groupBy("anchor").count().filter(F.col("count") > crowd)
    )
    segment_struct = F.struct(
        *_SEGMENT_KEY, "copies", F.isnotnull("count").alias("crowded"), "start", "end"
    )
    segments_by_text = distinct_segments.join(skewed_anchors, "anchor", "left").groupBy(
        *DOCUMENT_KEY
    )
    segments_by_text = materialize(
        segments_by_text.agg(F.collect_list(segment_struct).alias("pieces"))
    )
    segments_with_bytes = F.transform(
        "pieces",
        lambda segment: segment.withField("bytes", _slice_bytes(segment)).dropFields(
            "start", "end"
        ),
    )
    candidate_texts = sift(
        texts.select(*DOCUMENT_KEY, "bytes"), segments_by_text, DOCUMENT_KEY
    )
    return (
        candidate_texts.dropDuplicates(DOCUMENT_KEY)
        .join(segments_by_text, DOCUMENT_KEY)
        .select(F.inline(segments_with_bytes))
    )


def _search_shards(segments: DataFrame, window: int) -> DataFrame:
    """Return the spans of repeated windows in each segment. Shards never split an anchor group."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "anchor"):
            group_starts = find_run_starts(batch["anchor"].to_numpy())
            group_bytes = np.add.reduceat(
                pc.binary_length(batch["bytes"]).to_numpy(), group_starts
            )
            bounds = np.append(group_starts, batch.num_rows)
            for shard in chunk_by_size(group_bytes, _SHARD_BYTES):
                yield _search_shard(
                    batch[bounds[shard.start] : bounds[shard.stop]], window
                )

    partitioned = repartition_for_fan_out(segments, "anchor", task_bytes=_TASK_BYTES)
    sorted_segments = partitioned.sortWithinPartitions("anchor")
    return sorted_segments.mapInArrow(
        search_partition, "anchor bigint, digest bigint, start int, end int"
    )


def _search_shard(segments: pa.RecordBatch, window: int) -> pa.RecordBatch:
    data, offsets = get_string_buffers(segments["bytes"])
    text = np.insert(data.astype(np.uint16) + _SEPARATOR + 1, offsets[1:], _SEPARATOR)
    bounds = offsets + np.arange(len(offsets))
    sizes = np.diff(bounds)

    is_repeated = np.repeat(segments["copies"].to_numpy() > 1, sizes)
    # Windows within a segment are all distinct, so skip suffix sorting for single-segment anchors.
    group_sizes = np.diff(
        find_run_starts(segments["anchor"].to_numpy()), append=segments.num_rows
    )
    shares_anchor = np.repeat(np.repeat(group_sizes > 1, group_sizes), sizes)
    is_repeated[shares_anchor] |= _repeat_start_mask(text[shares_anchor], window)
    is_repeated &= np.arange(len(text)) + window < np.repeat(bounds[1:], sizes)

    starts, stops = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    segment_indices = np.searchsorted(bounds, starts, "right") - 1
    return pa.record_batch(
        {
            **{name: segments[name].take(segment_indices) for name in _SEGMENT_KEY},
            "start": (starts - bounds[segment_indices]).astype(np.int32),
            "end": (stops - 1 + window - bounds[segment_indices]).astype(np.int32),
        }
    )


def _repeat_start_mask(symbols: np.ndarray, window: int) -> np.ndarray:
    """Return a mask of suffixes that share a `window`-long prefix with a suffix array neighbour."""
    text = np.pad(symbols, (0, 1), constant_values=_SENTINEL)
    predecessors, lcp = compute_permuted_lcp(text, build_suffix_array(text))
    is_repeated = lcp >= window
    is_repeated[predecessors[is_repeated]] = True
    return is_repeated[:-1]
