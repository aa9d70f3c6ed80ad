"""Partition vectors into cells by coarse centroid, so that a query searches only nearby shards."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pulsefold.llm.batches import broadcast

# Fallback cell, used when a vector's dimension differs from the centroids' or there are none.
UNROUTED = -1

_KMEANS_ITERATIONS = 8
_TRIAL_QUERIES, _TRIAL_NEIGHBOURS = 512, 5
_ROW_BATCH_SIZE = 128


@dataclass(frozen=True)
class Router:
    """Coarse quantizer holding `cells`, their unit `centroids`, and the `probes` per query."""

    cells: np.ndarray
    centroids: np.ndarray
    probes: int

    @classmethod
    def fit(cls, sample: np.ndarray, n_cells: int, coverage: float) -> "Router":
        """Run k-means on unit vectors, and calibrate `probes` to the target neighbour `coverage`.

        Coverage is measured on the sample. Neighbours are closer together in the full table, so
        coverage there is at least as high.
        """
        sample = np.random.default_rng(0).permutation(np.unique(sample, axis=0))
        if min(n_cells, len(sample)) < 2:
            return cls(np.zeros(0, np.int32), np.zeros((0, 0), np.float32), 1)
        centroids = sample[:n_cells].copy()
        for _ in range(_KMEANS_ITERATIONS):
            sums = np.zeros_like(centroids)
            np.add.at(sums, _find_nearest(sample, centroids, 1)[:, 0], sample)
            norms = np.linalg.norm(sums, axis=1, keepdims=True)
            np.divide(sums, norms, out=centroids, where=norms > 0)

        queries = sample[:_TRIAL_QUERIES]
        labels = _find_nearest(sample, centroids, 1)[:, 0]
        nearest = _find_nearest(
            queries, sample, min(_TRIAL_NEIGHBOURS + 1, len(sample))
        )
        cell_ranks = np.argsort(np.argsort(-(queries @ centroids.T)))
        hit_ranks = np.take_along_axis(cell_ranks, labels[nearest], 1)[
            nearest != np.arange(len(queries))[:, None]
        ]
        probes = np.quantile(hit_ranks, coverage, method="higher") + 1
        cells = np.arange(len(centroids), dtype=np.int32)
        return cls(cells, centroids, len(cells) if coverage == 1 else int(probes))

    @classmethod
    def stored_in(cls, cells: pa.Table) -> "Router":
        """Load a router from a table with `cell`, `centroid` and `probes` columns."""
        routed = cells.drop_null().to_pydict()
        centroids = np.array(routed["centroid"], np.float32)
        return cls(
            np.array(routed["cell"], np.int32),
            centroids,
            max(routed["probes"], default=1),
        )

    def nearest_cells(self, spark: SparkSession, k: int) -> Column:
        """Return the `k` cells nearest to each row's `embedding`, in no particular order."""
        if not len(self.cells):
            return F.array(F.lit(UNROUTED))
        router_bc, k = broadcast(spark, self), min(k, len(self.cells))

        @F.arrow_udf("array<int>")
        def route(embeddings: pa.Array) -> pa.Array:
            cells = router_bc.value.cells
            centroids = router_bc.value.centroids
            nearest = np.full((len(embeddings), k), UNROUTED, np.int32)
            dims_match = embeddings.value_lengths().to_numpy() == centroids.shape[1]
            if dims_match.any():
                vectors = l2_normalize(to_matrix(embeddings.filter(dims_match)))
                nearest[dims_match] = cells[_find_nearest(vectors, centroids, k)]
            return pa.ListArray.from_arrays(
                np.arange(0, nearest.size + 1, k), nearest.ravel()
            )

        return F.array_distinct(route("embedding"))


def to_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert an array of equal-length lists to a matrix with one row per list."""
    return embeddings.flatten().to_numpy().reshape(len(embeddings), -1)


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt((vectors * vectors).sum(axis=1))


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Return the rows scaled to unit L2 norm, as float32."""
    return (vectors / l2_norms(vectors)[:, None]).astype(np.float32)


def _find_nearest(vectors: np.ndarray, targets: np.ndarray, k: int) -> np.ndarray:
    nearest = np.empty((len(vectors), k), np.intp)
    for start in range(0, len(vectors), _ROW_BATCH_SIZE):
        batch = slice(start, start + _ROW_BATCH_SIZE)
        nearest[batch] = np.argpartition(-(vectors[batch] @ targets.T), k - 1)[:, :k]
    return nearest
