"""Store a corpus as one sequence of token ids, in flat files that a training job can memory-map.

    <folder>/00000007.ids      the concatenated token ids of a shard's documents
    <folder>/00000007.offsets  each document's start offset, plus the final end offset
    <folder>/00000007.docs     the document ids
    <folder>/manifest/         one Parquet row per shard; writing it commits the corpus

Each task tokenizes its ranges of documents directly into shards, so token ids are never shuffled
and tasks run independently. A shard's global offset is the prefix sum of the sizes of the preceding
shards, stored in the manifest as `first_token` and `first_document`.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsefold import filesystem
from pulsefold.llm.batches import broadcast, chunk_texts
from pulsefold.llm.token_files.encoder import LazyEncoder, Vocabulary
from pulsefold.llm.token_files.order import in_shards, assign_shards
from pulsefold.llm.token_files.shards import SHARD_SUMMARY_SCHEMA, Shard, write_shard
from pulsefold.sinks.files import group_consecutive_rows

_MANIFEST_SCHEMA = f"{SHARD_SUMMARY_SCHEMA}, first_token bigint, first_document bigint"
_DUPLICATE_SHARD_ERROR = (
    "Two tasks wrote one shard, as the documents moved between reads; store them first"
)


def write_token_files(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    shard_bytes: int = 64 << 20,
) -> DataFrame:
    """Tokenize `text` into shard files in ascending `doc_id` order, and return the manifest.

    Each shard holds about `shard_bytes` of input, or one input block if the input is already
    range-partitioned by id. `folder` must not contain a committed corpus.

    Null text is treated as empty and encodes to just the end-of-document token. Null ids sort
    first. Rows with the same id are ordered by text hash, and duplicate rows are preserved. Empty
    input produces no shards.
    """
    spark = documents.sparkSession
    root = filesystem.qualify_path(spark, folder)
    encoder = broadcast(spark, LazyEncoder(vocabulary))
    sorted_documents, first_ids = in_shards(documents, shard_bytes)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sharded = (
            b.append_column("shard", assign_shards(b["doc_id"], first_ids))
            for b in batches
        )
        for (shard,), shard_batches in group_consecutive_rows(sharded, "shard"):
            chunks = (
                batch[row_slice]
                for batch in shard_batches
                for row_slice in chunk_texts(batch["text"])
            )
            encoded = (
                (chunk["doc_id"], *encoder.value.encode(chunk["text"]))
                for chunk in chunks
            )
            yield write_shard(root, shard, encoded)

    # The unpartitioned window is cheap because there is only one row per shard.
    window = Window.orderBy("shard")
    summaries = sorted_documents.mapInArrow(
        write_partition, SHARD_SUMMARY_SCHEMA
    ).withColumn("before", F.lag("shard").over(window))
    is_unique = F.assert_true(
        ~F.col("shard").eqNullSafe(F.col("before")), _DUPLICATE_SHARD_ERROR
    ).isNull()
    shards = summaries.filter(is_unique).drop("before")
    global_offsets = {
        "first_token": F.sum("n_tokens").over(window) - F.col("n_tokens"),
        "first_document": F.sum("n_documents").over(window) - F.col("n_documents"),
    }
    shards.withColumns(global_offsets).write.parquet(
        f"{root}/manifest", mode=_resolve_write_mode(spark, root)
    )
    return read_manifest(spark, root)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard, with its sizes, `doc_id` range and global offsets."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored document's `doc_id`, `start`, `n_tokens` and `ids`.

    `start` is the document's token offset within the corpus. `ids` are packed as little-endian
    unsigned 32-bit integers, regardless of their width on disk.
    """
    root = filesystem.qualify_path(spark, folder)
    manifest = read_manifest(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from Shard(root, entry).documents()

    partitioned = manifest.repartitionById(max(manifest.count(), 1), "shard")
    return partitioned.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _resolve_write_mode(spark: SparkSession, root: str) -> str:
    """Return a save mode that rejects a committed corpus but reuses a failed attempt's folder."""
    return "error" if filesystem.glob(spark, root, "manifest/*.parquet") else "append"
