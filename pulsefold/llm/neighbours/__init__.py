"""Approximate nearest neighbour search by cosine similarity, with one HNSW graph per shard.

Each row is assigned to the cell of its nearest coarse centroid. Each cell is hash-partitioned into
as many shards as it needs, so clusters of duplicates do not cause skew. The index is a regular
table with one row of flat arrays per shard. A search routes queries, in blocks, only to the shards
of their nearest cells, then merges the top results. The number of cells to probe is calibrated when
the index is built.

One large graph is cheaper to search than many small ones. So once every core has a shard, shards
grow with the table, up to what fits in a task's memory, and each calibrates its own beam width.

A row is ignored, both as a query and as a candidate, if its id is null or its vector is null,
empty, zero, or has a null or non-finite component. Vectors of different dimensions are never
compared. Rows with the same id and vector are deduplicated.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsefold.llm.batches import broadcast, lengths_to_offsets, ranges, find_run_starts
from pulsefold.llm.neighbours.graph import NO_NODE, Graph
from pulsefold.llm.neighbours.routing import (
    UNROUTED,
    Router,
    l2_normalize,
    l2_norms,
    to_matrix,
)
from pulsefold.workspace import materialize

# Identical vectors share a node, whose ids are `ids[id_offsets[node] : id_offsets[node + 1]]`.
_INDEX_SCHEMA = (
    "dimensions int, shard int, vectors array<double>, ids array<bigint>, "
    "id_offsets array<bigint>, layer_sizes array<bigint>, neighbours array<array<int>>, "
    "beam bigint, cell int, centroid array<float>, probes bigint"
)
_QUERIES_PER_BLOCK = 4096
_QUERY_BATCH_SIZE = 256

# Cell sizes vary, and a slightly oversized cell is not worth splitting.
_OVERFILL_FACTOR = 1.25

# Minimum dimensions assumed when sizing shards. Below this, edges and visited flags take more
# memory than the vector itself.
_SHORTEST_COUNTED = 64


@dataclass(frozen=True)
class HnswConfig:
    """Shard size, node degree, and the beam widths for building and searching the index.

    If `shard_rows` is unset, rows are divided evenly across cores, with at least `min_shard_rows`
    per shard and capped at `shard_bytes` of vectors. Each shard widens `search_beam` until trial
    queries reach the target `recall` within that shard.

    Up to `max_cells` centroids are fitted on up to `sample_rows` rows. A query probes enough cells
    to cover the fraction `coverage` of its true neighbours; at 1, it searches every shard.
    """

    shard_rows: int | None = None
    degree: int = 16
    build_beam: int = 64
    search_beam: int = 160
    max_cells: int = 4096
    sample_rows: int = 32_768
    coverage: float = 0.97
    recall: float = 0.97
    min_shard_rows: int = 8192
    shard_bytes: int = 64 << 20

    def __post_init__(self):
        if self.degree < 2:
            raise ValueError("A node needs at least two neighbours")

    def rows_per_shard(self, n_rows: int, n_cores: int, dimensions: int) -> int:
        """Return the target shard size for a table of `n_rows` vectors."""
        target_rows = max(math.ceil(n_rows / n_cores), self.min_shard_rows)
        max_rows = self.shard_bytes // (8 * max(dimensions, _SHORTEST_COUNTED))
        return self.shard_rows or max(1, min(target_rows, max_rows))


def build_index(vectors_df: DataFrame, config: HnswConfig = HnswConfig()) -> DataFrame:
    """Index every valid (`vec_id`, `embedding`) row and return the materialized index."""
    spark = vectors_df.sparkSession
    valid_df = _filter_valid_vectors(vectors_df)
    n_rows, dimensions = valid_df.agg(F.count("*"), F.ceil(F.avg("dimensions"))).first()
    shard_rows = config.rows_per_shard(
        n_rows, spark.sparkContext.defaultParallelism, dimensions or 0
    )
    router = _fit_router(valid_df, n_rows, shard_rows, config)
    routed_df = materialize(
        valid_df.distinct().withColumn("cell", router.nearest_cells(spark, 1)[0])
    )
    (sharded_df, n_shards), router_bc = _split_cells(
        routed_df, "shard", shard_rows
    ), broadcast(spark, router)

    def build(shard: pa.Table) -> pa.Table:
        return _build_shard(shard, router_bc.value, config)

    partitioned_df = sharded_df.repartitionById(n_shards, "shard")
    return materialize(
        partitioned_df.groupBy("shard", "dimensions").applyInArrow(build, _INDEX_SCHEMA)
    )


def find_nearest_neighbours(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    config: HnswConfig = HnswConfig(),
) -> DataFrame:
    """Return the approximate `k` nearest neighbours of each (`vec_id`, `embedding`) query row.

    The output columns are `query_id`, `rank` (1-based), `vec_id` and `score`, the cosine similarity
    of the original vectors in double precision. Ties are broken by the smaller id. Rows with the
    query's own id are excluded, and queries with the same id share one ranking.
    """
    # Safe to collect: there is one row per cell, and the config caps the number of cells.
    cells_df = index_df.groupBy("cell", "centroid", "probes").agg(
        F.min("shard"), F.max("shard")
    )
    cells = cells_df.toDF("cell", "centroid", "probes", "first", "last").toArrow()
    spark = index_df.sparkSession
    router = Router.stored_in(cells)
    probed_cells = router.nearest_cells(spark, router.probes)
    routed_df = (
        _filter_valid_vectors(queries_df).distinct().withColumn("cell", probed_cells)
    )
    probes_df = materialize(routed_df).withColumn("cell", F.explode("cell"))
    assigned_df, _ = _split_cells(probes_df, "block", _QUERIES_PER_BLOCK)
    blocks_df = assigned_df.groupBy("dimensions", "cell", "block").agg(
        F.collect_list(F.struct("vec_id", "embedding")).alias("queries")
    )
    shard_ranges_df = F.broadcast(
        spark.createDataFrame(cells.select(["cell", "first", "last"]))
    )
    shard_queries_df = blocks_df.join(shard_ranges_df, "cell").select(
        "dimensions", "queries", F.explode(F.sequence("first", "last")).alias("shard")
    )
    n_shards = max(cells["last"].to_pylist(), default=0) + 1
    requests_df = shard_queries_df.repartitionById(n_shards, "shard").join(
        index_df.repartitionById(n_shards, "shard").hint("shuffle_hash"),
        ["shard", "dimensions"],
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request in batch.to_struct_array():
                yield from _search_shard(request, k, max(config.search_beam, k + 1))

    candidates_df = requests_df.mapInArrow(
        search, "query_id bigint, vec_id bigint, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked_df = candidates_df.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.filter(F.col("rank") <= k)


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    typed_df = vectors_df.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("embedding"),
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_df = typed_df.filter(F.isnotnull("vec_id") & is_finite & is_nonzero)
    return valid_df.withColumn("dimensions", F.size("embedding"))


def _hash_bucket(n_buckets: Column) -> Column:
    return F.pmod(F.xxhash64("vec_id", "embedding"), n_buckets)


def _fit_router(
    valid_df: DataFrame, n_rows: int, shard_rows: int, config: HnswConfig
) -> Router:
    """Fit one cell per `shard_rows` rows, using sampled vectors of the most common dimension."""
    n_cells = min(math.ceil(n_rows / shard_rows), config.max_cells)
    sample = np.ones((1, 1))
    if n_cells > 1:
        is_sampled = _hash_bucket(F.lit(math.ceil(n_rows / config.sample_rows))) == 0
        sampled_rows = valid_df.filter(is_sampled).limit(config.sample_rows).toArrow()
        if len(dims := sampled_rows["dimensions"].to_numpy()):
            embeddings = sampled_rows["embedding"].filter(
                dims == np.bincount(dims).argmax()
            )
            sample = to_matrix(embeddings.combine_chunks())
    return Router.fit(l2_normalize(sample), n_cells, config.coverage)


def _split_cells(
    df: DataFrame, output_col: str, target_rows: int
) -> tuple[DataFrame, int]:
    """Hash-partition each cell into buckets of about `target_rows` rows.

    Return the rows with their bucket id in `output_col`, and the total number of buckets.
    """
    cells = df.groupBy("cell").count().toArrow().sort_by("cell")
    n_buckets = np.ceil(
        cells["count"].to_numpy() / (target_rows * _OVERFILL_FACTOR)
    ).astype(np.int64)
    plan = pa.table(
        {
            "cell": cells["cell"],
            "first": lengths_to_offsets(n_buckets)[:-1],
            "parts": n_buckets,
        }
    )
    joined_df = df.join(F.broadcast(df.sparkSession.createDataFrame(plan)), "cell")
    bucket_id = (F.col("first") + _hash_bucket(F.col("parts"))).cast("int")
    return joined_df.select(*df.columns, bucket_id.alias(output_col)), max(
        1, int(n_buckets.sum())
    )


def _build_shard(shard: pa.Table, router: Router, config: HnswConfig) -> pa.Table:
    ids = shard["vec_id"].to_numpy()
    embeddings = to_matrix(shard["embedding"].combine_chunks())
    unique_vectors, inverse = np.unique(embeddings, axis=0, return_inverse=True)
    # Shuffle the sorted vectors with a fixed seed, so that a retried task builds the same graph.
    order = np.random.default_rng(0).permutation(len(unique_vectors))
    vectors = unique_vectors[order]
    nodes = np.argsort(order)[inverse.ravel()]
    graph = Graph.build(l2_normalize(vectors), config.degree, config.build_beam)
    cell = shard["cell"][0].as_py()
    centroid = None if cell == UNROUTED else router.centroids[cell]
    return pa.table(
        {
            "dimensions": shard["dimensions"][:1],
            "shard": shard["shard"][:1],
            "vectors": [vectors.ravel()],
            "ids": [ids[np.lexsort((ids, nodes))]],
            "id_offsets": [lengths_to_offsets(np.bincount(nodes))],
            "layer_sizes": [[len(layer) for layer in graph.layers]],
            "neighbours": [[layer.ravel() for layer in graph.layers]],
            "beam": [graph.beam_for(config.recall, config.search_beam)],
            "cell": shard["cell"][:1],
            "centroid": pa.array([centroid], pa.list_(pa.float32())),
            "probes": [router.probes],
        }
    )


def _search_shard(
    request: pa.StructScalar, k: int, beam: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's top `k` rows for each query in a block, rescoring `beam` nodes exactly."""
    vectors, ids, id_offsets, layer_sizes = (
        request[name].values.to_numpy()
        for name in ("vectors", "ids", "id_offsets", "layer_sizes")
    )
    vectors = vectors.reshape(layer_sizes[0], -1)
    flat_layers = (layer.values.to_numpy() for layer in request["neighbours"].values)
    layers = [layer.reshape(size, -1) for layer, size in zip(flat_layers, layer_sizes)]
    graph = Graph(l2_normalize(vectors), layers)
    norms = l2_norms(vectors)
    # Only a node's k + 1 smallest ids can reach the top k, since one may be the query's own id.
    id_counts = np.minimum(np.diff(id_offsets), k + 1)

    block = request["queries"].values
    for start in range(0, len(block), _QUERY_BATCH_SIZE):
        query_ids, embeddings = block[start : start + _QUERY_BATCH_SIZE].flatten()
        query_ids, queries = query_ids.to_numpy(), to_matrix(embeddings)
        nearest = graph.search(
            l2_normalize(queries), max(beam, request["beam"].as_py())
        )[:, :beam]
        products = np.stack(
            [(vectors[nodes] * queries).sum(axis=1) for nodes in nearest.T], axis=1
        )
        cosines = products / (norms[nearest] * l2_norms(queries)[:, None])

        query_idx, slot_idx = np.nonzero(nearest != NO_NODE)
        nodes = nearest[query_idx, slot_idx]
        candidate_ids = ids[ranges(id_offsets[nodes], id_counts[nodes])]
        scores = np.repeat(cosines[query_idx, slot_idx], id_counts[nodes])
        yield _select_top_k(
            np.repeat(query_ids[query_idx], id_counts[nodes]), candidate_ids, scores, k
        )


def _select_top_k(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    order = np.lexsort((ids, -scores, query_ids))
    order = order[ids[order] != query_ids[order]]
    ranks = ranges(0, np.diff(find_run_starts(query_ids[order]), append=len(order)))
    top_k = order[ranks < k]
    return pa.record_batch(
        {"query_id": query_ids[top_k], "vec_id": ids[top_k], "score": scores[top_k]}
    )
