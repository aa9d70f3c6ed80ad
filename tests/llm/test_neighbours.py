import math

import numpy as np
import pytest

from pulsefold.llm import queries
from pulsefold.llm.neighbours import HnswConfig, build_index, find_nearest_neighbours
from pulsefold.llm.neighbours.graph import NO_NODE, Graph
from pulsefold.llm.neighbours.routing import l2_normalize
from tests.builders import make_df, rows
from tests.llm.corpus import read_table_columns, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbours(
    records: list[tuple], query_stride: int, k: int = 5
) -> dict[tuple[int, int], float]:
    ids = np.array([vec_id for vec_id, _ in records])
    vectors = np.array([vector for _, vector in records], np.float32).astype(float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbours = {}
    for query in np.flatnonzero(ids % query_stride == 0):
        cosines = (unit_vectors * unit_vectors[query]).sum(axis=1)
        nearest = [row for row in np.lexsort((ids, -cosines))[: k + 1] if row != query][
            :k
        ]
        neighbours |= {(ids[query], ids[row]): cosines[row] for row in nearest}
    return neighbours


def recall(result, expected: dict) -> float:
    actual = {(query, vec_id): score for query, _, vec_id, score in rows(result)}
    assert len(actual) == len(expected)
    shared = actual.keys() & expected.keys()
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-12) for pair in shared
    )
    return len(shared) / len(expected)


def test_graph_is_layered_without_self_loops_or_duplicate_edges():
    vectors = np.random.default_rng(0).normal(size=(1500, 8)).astype(np.float32)
    graph = Graph.build(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 6, 32)
    assert [layer.shape for layer in graph.layers] == [
        (1500, 12),
        (250, 6),
        (41, 6),
        (6, 6),
    ]
    for layer in graph.layers:
        for node, row in enumerate(layer):
            links = row[row != NO_NODE].tolist()
            assert links and node not in links and len(set(links)) == len(links)
            assert max(links) < len(layer)
    assert (graph.search(graph.vectors[:200], 32)[:, 0] == np.arange(200)).all()


def random_unit_vectors(count: int, dimensions: int) -> np.ndarray:
    return l2_normalize(np.random.default_rng(count).normal(size=(count, dimensions)))


def test_full_width_beam_returns_each_node_once_in_similarity_order():
    graph = Graph.build(random_unit_vectors(300, 8), 6, 32)
    query_vectors = random_unit_vectors(20, 8)
    neighbours = graph.search(query_vectors, 310)
    assert (np.sort(neighbours[:, :300]) == np.arange(300)).all() and (
        neighbours[:, 300:] == NO_NODE
    ).all()
    cosines = np.take_along_axis(
        query_vectors @ graph.vectors.T, neighbours[:, :300], axis=1
    )
    assert (np.diff(cosines) < 1e-6).all()


def test_shard_widens_search_beam_to_meet_target_recall(spark):
    records = list(enumerate(random_unit_vectors(1500, 32).tolist()))
    df = make_df(spark, SCHEMA, records)
    expected = brute_force_neighbours(records, 15)

    def measure_recall(target_recall: float) -> float:
        config = HnswConfig(
            400, degree=6, search_beam=6, max_cells=1, recall=target_recall
        )
        index = build_index(df, config)
        query_df = df.filter("vec_id % 15 = 0")
        return recall(find_nearest_neighbours(index, query_df, 5, config), expected)

    assert measure_recall(0) < 0.8 and measure_recall(0.97) >= 0.95


def test_shard_size_scales_with_table_size_up_to_task_limit():
    sizes = [
        HnswConfig().rows_per_shard(total, 10, 64)
        for total in (0, 10**5, 10**6, 10**10)
    ]
    assert sizes == [8192, 10**4, 10**5, 2**17]
    assert HnswConfig().rows_per_shard(10**4, 10, 4096) == 2048


@pytest.mark.parametrize("cells", [1, 3], ids=["by hash", "by centroid"])
def test_recall_across_shards_with_skewed_data(spark, cells):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4500, 48))
    vectors[:750] = vectors[0]
    vectors[750:1500] = vectors[0] + 0.05 * vectors[750:1500]
    records = list(enumerate(rng.permutation(vectors).tolist()))
    df = make_df(spark, SCHEMA, records)
    config = HnswConfig(shard_rows=1500, max_cells=cells)
    index = build_index(df, config)
    assert sorted(i for (ids,) in rows(index, "ids") for i in ids) == list(range(4500))
    result = find_nearest_neighbours(index, df.filter("vec_id % 15 = 0"), 5, config)
    assert (
        3 <= index.count() < 3 + cells
        and recall(result, brute_force_neighbours(records, 15)) >= 0.95
    )


def test_probe_count_grows_sublinearly_with_table_size(spark):
    records = list(enumerate(np.random.default_rng(2).normal(size=(6400, 16)).tolist()))
    probes = []
    for count in (800, 6400):
        df = make_df(spark, SCHEMA, records[:count])
        config = HnswConfig(shard_rows=100)
        index = build_index(df, config)
        result = find_nearest_neighbours(index, df.filter("vec_id % 20 = 0"), 5, config)
        assert recall(result, brute_force_neighbours(records[:count], 20)) >= 0.9
        probes.append(index.select("probes").first()[0])
    assert probes[1] < 4 * probes[0]


def test_recall_on_embeddings_table(spark, data_dir):
    expected = brute_force_neighbours(
        read_table_columns(data_dir, "embeddings", "vec_id", "embedding"), 50
    )
    assert recall(queries.embedding_neighbours(spark, data_dir), expected) >= 0.98


@pytest.mark.parametrize(
    "shard_rows", [8192, 3], ids=["one cell", "more cells than vectors"]
)
def test_handles_edge_case_rows(spark, shard_rows):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [1, -math.inf]]
    records = [
        *enumerate(invalid_vectors, 10),
        (None, [1, 0]),
        (0, [1, 0]),
        (0, [1, 0]),
        (3, [2, 0]),
        (2, [1e-30, 0]),
        (1, [0, 1e30]),
        (7, [1, 0, 0]),
    ]
    df = with_conflicting_columns(make_df(spark, SCHEMA, records))
    index = build_index(df, HnswConfig(shard_rows))
    assert rows(
        find_nearest_neighbours(index, df.filter("vec_id NOT IN (1, 2, 3)"), 5)
    ) == [
        (0, 1, 2, 1),
        (0, 2, 3, 1),
        (0, 3, 1, 0),
    ]
    assert rows(find_nearest_neighbours(index, df.limit(0), 5)) == []
    assert rows(find_nearest_neighbours(build_index(df.limit(0)), df, 5)) == []
