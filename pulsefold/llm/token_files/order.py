"""Partition documents into shards by ascending id, skipping the shuffle when the layout allows.

Most corpora are assigned ids in write order, so each file block holds a disjoint id range. This can
be detected by scanning only the id column. Each block then becomes a shard in the task that reads
it, and no text is shuffled. Any other input is repartitioned by range.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsefold.llm.batches import broadcast
from pulsefold.llm.columns import sanitize_utf8
from pulsefold.operators.tuning import task_count

# Block size tolerance relative to the target shard size: the average block may be up to `_FINER`
# times smaller, and the largest block up to `_COARSER` times larger.
_FINER, _COARSER = 16, 4


class ShardLayout(NamedTuple):
    """Sorted `rows` of `doc_id` and `text`, where each partition holds whole, contiguous shards.

    `first_ids` holds the first document id of each shard. If None, each partition is one shard.
    """

    rows: DataFrame
    first_ids: Broadcast | None


def in_shards(documents: DataFrame, shard_bytes: int) -> ShardLayout:
    """Partition documents into shards, sorted by id (nulls first) and then by text hash."""
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_utf8("text").alias("text")
    )
    keyed = texts.withColumn("hash", F.xxhash64("text"))
    n_partitions = task_count(documents, shard_bytes)
    first_ids = _find_shard_boundaries(
        texts, task_count(documents, shard_bytes * _COARSER), n_partitions * _FINER
    )
    if first_ids is None:
        # The source partition id is only a tiebreaker that lets long runs of duplicates be split.
        keyed = keyed.withColumn("origin", F.spark_partition_id())
        keyed = keyed.repartitionByRange(n_partitions, "doc_id", "hash", "origin")
    return ShardLayout(
        keyed.sortWithinPartitions("doc_id", "hash").select(*texts.columns), first_ids
    )


def assign_shards(doc_ids: pa.Array, first_ids: Broadcast | None) -> pa.Array:
    """Return the shard index of each document. Must be called inside a Spark task."""
    if first_ids is None:
        return pa.repeat(TaskContext.get().partitionId(), len(doc_ids))
    return pa.array(first_ids.value[1:].searchsorted(doc_ids.to_numpy(), "right"))


def _find_shard_boundaries(
    documents: DataFrame, min_blocks: int, max_blocks: int
) -> Broadcast | None:
    """Broadcast the sorted first ids of the input blocks, or return None if unusable as shards.

    Requires at most `max_blocks` blocks, none holding more than 1 / `min_blocks` of the rows, with
    non-null ids in non-overlapping ranges.
    """
    block = F.struct(
        F.spark_partition_id(), F.input_file_name(), F.input_file_block_start()
    )
    blocks = documents.select("doc_id", block.alias("block")).groupBy("block")
    block_stats = blocks.agg(
        F.min("doc_id"), F.max("doc_id"), F.count("doc_id"), F.count("*")
    )
    stats_table = (
        block_stats.drop("block")
        .toDF("first", "last", "named", "rows")
        .limit(max_blocks + 1)
        .toArrow()
    )
    if (
        not 0 < len(stats_table) <= max_blocks
        or stats_table["named"] != stats_table["rows"]
    ):
        return None
    first_ids, last_ids, _, row_counts = (
        column.to_numpy() for column in stats_table.sort_by("first").columns
    )
    is_usable = (
        last_ids[:-1] < first_ids[1:]
    ).all() and row_counts.max() * min_blocks <= row_counts.sum()
    return broadcast(documents.sparkSession, first_ids) if is_usable else None
