"""Near-duplicate detection using SimHash fingerprints and pigeonring similarity search.

See Qin and Xiao (2018), "Pigeonring: a principle for faster thresholded similarity search". Arrange
a fingerprint's m segments in a ring. If two fingerprints differ in at most t bits, there is a start
segment from which every chain of l consecutive segments differs in at most l * t / m bits.

These distance budgets force most segments of a chain to be equal, so the equal segments serve as
the shuffle key. With 8 segments and a distance of 2, a key has 48 bits: unrelated fingerprints
rarely collide, and since fingerprints are deduplicated first, no bucket can exceed 65,536 of them.
Each task emits a spanning forest instead of all matching pairs.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsefold.functions.columns import ColumnLike
from pulsefold.llm.batches import find_run_starts, rebatch_by_group
from pulsefold.llm.columns import DOCUMENT_KEY, document_key_columns, utf8_bytes
from pulsefold.operators.components import connected_components
from pulsefold.operators.tuning import spread
from pulsefold.workspace import materialize, materialize_with_cleanup

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: ColumnLike, shingle_size: int = 3) -> Column:
    """Return the 64-bit SimHash of a text's word shingles, as a signed integer.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    hash of more than half the shingles. Text with fewer than `shingle_size` words forms a single
    shingle; text with no words hashes to 0.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_size) for text in texts], pa.int64()
        )

    return simhash(utf8_bytes(text))


def _simhash(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    shifted = [itertools.islice(words, offset, None) for offset in range(shingle_size)]
    shingles = map(b" ".join, zip(*shifted[: len(words)]))
    hashes = map(xxhash.xxh64_digest, shingles, itertools.repeat(_HASH_SEED))
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while digests := b"".join(itertools.islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


@dataclass(frozen=True)
class SimHashConfig:
    """Search settings: the maximum Hamming distance and the number of segments per fingerprint."""

    max_distance: int = 2
    segments: int = 8

    def __post_init__(self):
        if not 0 <= self.max_distance < self.segments <= _FINGERPRINT_BITS:
            raise ValueError(
                "There must be more segments than differing bits, and at most 64"
            )

    def budget(self, length: int) -> int:
        """Return the maximum Hamming distance allowed in a chain of `length` segments."""
        return length * self.max_distance // self.segments

    def chain(self, start: int) -> list[int]:
        """Return the bit masks of all segments in ring order, beginning at `start`."""
        bounds = [
            1 << (_FINGERPRINT_BITS * segment // self.segments)
            for segment in range(self.segments + 1)
        ]
        masks = [high - low for low, high in itertools.pairwise(bounds)]
        return masks[start:] + masks[:start]

    def patterns(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start segment and equal-bits mask of each mismatch pattern within budget."""
        chain_length = self.segments - 1
        mismatch_patterns = [
            positions
            for positions in itertools.combinations(
                range(chain_length), self.budget(chain_length)
            )
            if all(
                distance <= self.budget(pos + 1)
                for distance, pos in enumerate(positions, 1)
            )
        ]
        key_masks = [
            sum(
                mask
                for pos, mask in enumerate(self.chain(start)[:chain_length])
                if pos not in positions
            )
            for start in range(self.segments)
            for positions in mismatch_patterns
        ]
        starts = np.repeat(np.arange(self.segments), len(mismatch_patterns))
        return starts, np.array(key_masks, np.uint64).view(np.int64)

    def close_pairs(
        self, fingerprints: np.ndarray, starts: np.ndarray, bucket_ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield same-bucket row index pairs within every chain budget and within `max_distance`."""
        chain_masks = np.array(
            [self.chain(start) for start in range(self.segments)], np.uint64
        )
        chain_masks = chain_masks.cumsum(axis=1)
        rows = np.arange(len(fingerprints))
        for offset in itertools.count(1):
            rows = rows[rows + offset < bucket_ends[rows]]
            if not len(rows):
                return
            candidates = rows
            diff_bits = fingerprints[rows] ^ fingerprints[rows + offset]
            for length in range(1, self.segments):
                distances = np.bitwise_count(
                    diff_bits & chain_masks[starts[candidates], length - 1]
                )
                within_budget = distances <= self.budget(length)
                candidates = candidates[within_budget]
                diff_bits = diff_bits[within_budget]
            matches = candidates[np.bitwise_count(diff_bits) <= self.max_distance]
            yield matches, matches + offset


def link_fingerprints(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges (`one`, `other`) between distinct `fingerprint` values.

    The edges form the same connected components as the full set of near-duplicate pairs.
    """
    starts, masks = config.patterns()

    def build_spanning_forest(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "pattern", "key"):
            pattern, key, values = (column.to_numpy() for column in batch.columns)
            bounds = np.append(find_run_starts(pattern, key), len(key))
            bucket_ends = np.repeat(bounds[1:], np.diff(bounds))
            roots = np.arange(len(key))
            for pair in config.close_pairs(
                values.view(np.uint64), starts[pattern], bucket_ends
            ):
                _union_sets(roots, *pair)
            is_linked = values != values[roots]
            yield pa.record_batch(
                {"one": values[is_linked], "other": values[roots[is_linked]]}
            )

    keyed = fingerprints.select(
        "fingerprint", F.posexplode(F.lit(masks.tolist())).alias("pattern", "mask")
    ).select(
        "pattern",
        F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"),
        "fingerprint",
    )
    bucket_cols = ["key", "pattern"]
    buckets = keyed.repartition(*bucket_cols).sortWithinPartitions(
        *bucket_cols, "fingerprint"
    )
    return buckets.mapInArrow(build_spanning_forest, "one bigint, other bigint")


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each row pair in place, compressing `roots` to each set's lowest index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        root_pairs = roots[left[is_disjoint]], roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(*root_pairs), np.minimum(*root_pairs))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def near_duplicate_groups(
    documents: DataFrame, shingle_size: int = 3, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Group (`doc_id`, `text`) rows into connected components of near-duplicate fingerprints.

    Returns each row's `doc_id` and `fingerprint`, plus its group's minimum id as `component_id` and
    minimum fingerprint as `group`. Null and blank texts have fingerprint 0 and are grouped like any
    others. Rows with a null id are also linked; a group with only null ids has a null
    `component_id`.
    """
    return _assign_duplicate_groups(documents, shingle_size, config).drop(*DOCUMENT_KEY)


def drop_near_duplicates(
    documents: DataFrame, shingle_size: int = 3, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Deduplicate to exactly one row per `near_duplicate_groups` group, preserving all columns.

    Keeps the row with the smallest `doc_id`, nulls last, breaking ties by text hash. Among rows
    with the same id and text, an arbitrary one is kept.
    """
    sort_key = F.struct(F.isnull("doc_id"), *DOCUMENT_KEY)
    groups = _assign_duplicate_groups(documents, shingle_size, config).groupBy("group")
    retained_keys = groups.agg(F.min(sort_key).alias("first")).select(
        "first.id_key", "first.text_key"
    )
    rows = documents.select(F.struct("*").alias("row"), *document_key_columns())
    return (
        rows.dropDuplicates(DOCUMENT_KEY)
        .join(retained_keys, DOCUMENT_KEY, "semi")
        .select("row.*")
    )


def _assign_duplicate_groups(
    documents: DataFrame, shingle_size: int, config: SimHashConfig
) -> DataFrame:
    texts = spread(documents.select("doc_id", "text"))
    fingerprint_col = fingerprint("text", shingle_size).alias("fingerprint")
    rows = materialize(texts.select("doc_id", *document_key_columns(), fingerprint_col))
    groups = materialize_with_cleanup(
        rows.sparkSession, lambda: _group_fingerprints(rows, config)
    )
    return rows.join(groups, "fingerprint").select(
        *rows.columns, "component_id", "group"
    )


def _group_fingerprints(rows: DataFrame, config: SimHashConfig) -> DataFrame:
    fingerprints = materialize(
        rows.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    components = connected_components(
        link_fingerprints(fingerprints, config), "one", "other"
    )
    members = materialize(
        fingerprints.join(
            components, F.col("fingerprint") == F.col("node"), "left"
        ).select(
            "fingerprint",
            "doc_id",
            F.coalesce("component", "fingerprint").alias("group"),
        )
    )
    component_ids = materialize(
        members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    )
    return members.join(component_ids, "group").drop("doc_id")
