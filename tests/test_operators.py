import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsefold.operators.components import connected_components
from pulsefold.operators.groups import (
    MAX_GROUP_ROWS_CONF,
    GroupPartitioner,
    earlier,
    nearest,
    group_aggregate,
)
from pulsefold.operators.joins import null_safe_join, salted_lookup_join
from pulsefold.operators.ordered import (
    asof_join,
    forward_fill,
    first_per_key,
    with_quantiles,
    with_global_rank,
)
from pulsefold.operators.spelling import one_edit_candidates
from tests.builders import make_df, sort_nulls_first, rows

SCHEMA = "key string, seq int, value double"


@pytest.fixture(params=[False, True], ids=["whole", "split"])
def groups(request, configure):
    # AQE would otherwise coalesce small tables into a single partition.
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    return GroupPartitioner(["key"], split=request.param)


@pytest.fixture(scope="module")
def records():
    """Return rows with one hot key, a null key, many ties and a long run of nulls."""
    rng = random.Random(1)
    keys = rng.choices(["hot", "a", "b", None], weights=[12, 2, 1, 2], k=400)
    generated = [
        (
            key,
            seq,
            (
                None
                if 100 < seq < 300 or rng.random() < 0.2
                else float(rng.randint(-5, 20))
            ),
        )
        for seq, key in enumerate(keys)
    ]
    return [
        *rng.sample(generated, len(generated)),
        ("blank", 0, None),
        ("single", 0, 7.0),
    ]


def test_window_aggregates_match_python_reference(spark, groups, records):
    expected = []
    for key, seq, value in records:
        group = [
            (s, v)
            for k, s, v in sort_nulls_first(records)
            if k == key and v is not None
        ]
        preceding = [v for s, v in group if s < seq]
        running_aggs = (
            (sum(preceding), min(preceding), max(preceding), preceding[-1])
            if preceding
            else (None,) * 4
        )
        expected.append(
            (
                key,
                seq,
                value,
                *running_aggs,
                sum(v for _, v in group) if group else None,
            )
        )

    result_df = groups.attach(
        make_df(spark, SCHEMA, records),
        ["seq"],
        total=earlier(F.sum, "value"),
        least=earlier(F.min, "value"),
        most=earlier(F.max, "value"),
        previous=earlier(nearest, "value"),
        whole=group_aggregate(F.sum, "value"),
    )
    assert rows(result_df) == sort_nulls_first(expected)


def test_groups_are_split_only_above_max_group_rows(spark, configure):
    df = make_df(
        spark, SCHEMA, [("a", 1, None), ("a", 2, None), ("a", 3, None), ("b", 1, None)]
    )
    configure({MAX_GROUP_ROWS_CONF: 3})
    assert not GroupPartitioner.measure(df, ["key"]).split
    configure({MAX_GROUP_ROWS_CONF: 2})
    assert GroupPartitioner.measure(df, ["key"]).split
    assert not GroupPartitioner.measure(df.limit(0), ["key"]).split


def test_split_group_is_distributed_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    skewed_df = spark.range(4000).withColumn("key", F.lit("hot"))
    counted_df = GroupPartitioner(["key"], split=True).attach(
        skewed_df, ["id"], before=earlier(F.sum, F.lit(1))
    )
    partition_counts_df = counted_df.groupBy(F.spark_partition_id()).agg(
        F.count("before").alias("rows")
    )
    assert max(rows(partition_counts_df, "rows"))[0] < 2000


def test_forward_fill_fills_each_column_independently(spark, groups):
    data = [
        ("k", 1, None, "u"),
        ("k", 2, "t", None),
        ("k", 3, None, "v"),
        ("other", 4, None, None),
    ]
    filled_df = forward_fill(
        groups,
        make_df(spark, "key string, seq int, a string, b string", data),
        ["seq"],
        ["a", "b"],
    )
    assert rows(filled_df, "seq", "a", "b") == [
        (1, None, "u"),
        (2, "t", "u"),
        (3, "t", "v"),
        (4, None, None),
    ]


def test_asof_join_matches_linear_search(spark, groups, records):
    history = [("hot", since, f"from {since}") for since in (50, 51, 320)] + [
        ("a", 0, None)
    ]
    expected = []
    for key, seq, value in records:
        candidates = [
            (since, note) for k, since, note in history if k == key and since <= seq
        ]
        expected.append((key, seq, value, *max(candidates, default=(None, None))))
    history_df = make_df(spark, "key string, since int, note string", history)
    joined_df = asof_join(
        groups, make_df(spark, SCHEMA, records), history_df, "seq", "since"
    )
    assert rows(joined_df) == sort_nulls_first(expected)


@pytest.mark.parametrize("counted", [False, True])
def test_quantiles_match_numpy(spark, groups, records, counted):
    df = make_df(spark, SCHEMA, records)
    probabilities = {"low": 0.025, "median": 0.5, "top": 1.0}
    if counted:
        counts_df = df.groupBy("key", "value").count()
        result_df = with_quantiles(
            groups, counts_df, "value", probabilities, frequency="count"
        )
    else:
        result_df = with_quantiles(groups, df, "value", probabilities, tiebreak=["seq"])
    actual = rows(result_df.select("key", *probabilities).distinct())
    assert len(actual) == len({key for key, _, _ in records})
    for key, *quantiles in actual:
        group = [v for k, _, v in records if k == key and v is not None]
        expected = (
            np.quantile(group, list(probabilities.values())).tolist()
            if group
            else [None] * 3
        )
        assert quantiles == pytest.approx(expected)


def test_global_rank_counts_strictly_preceding_rows(spark, configure, records):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    sort_keys = [(value is None, value or 0) for _, _, value in records]
    expected = [
        (*row, 1 + sum(k < sort_key for k in sort_keys))
        for row, sort_key in zip(records, sort_keys)
    ]
    ranked_df = with_global_rank(
        make_df(spark, SCHEMA, records), [F.col("value").isNull(), "value"], "rank"
    )
    assert rows(ranked_df) == sort_nulls_first(expected)


def test_first_per_key_preserves_nulls_in_first_row(spark):
    df = make_df(spark, SCHEMA, [("a", 2, 5.0), ("a", 1, None), (None, 3, 1.0)])
    assert rows(first_per_key(df, ["key"], ["seq"])) == [(None, 3, 1.0), ("a", 1, None)]


def test_null_keys_match_only_in_null_safe_join(spark, records):
    df = make_df(spark, SCHEMA, records)
    lookup_df = make_df(
        spark, "key string, name string", [("hot", "x"), ("hot", "y"), (None, "z")]
    )
    assert rows(salted_lookup_join(df, lookup_df, "key", ["seq"])) == rows(
        df.join(lookup_df, "key", "left")
    )
    matched_df = null_safe_join(df, lookup_df, ["key"], "inner")
    assert rows(matched_df.select("key", "name").distinct()) == rows(lookup_df)


@pytest.mark.parametrize("max_group_rows", [1000, 40])
def test_connected_components_handles_long_chains_and_star_graphs(
    spark, configure, max_group_rows
):
    configure({MAX_GROUP_ROWS_CONF: max_group_rows})
    chain = random.Random(2).sample(range(100, 124), 24)
    edges = [
        *itertools.pairwise(chain),
        *[(999, leaf) for leaf in range(200, 250)],
        (7, 7),
        (201, 999),
    ]
    expected = [(node, 100) for node in range(101, 124)] + [
        (n, 200) for n in [*range(201, 250), 999]
    ]
    assert (
        rows(connected_components(make_df(spark, "a long, b long", edges), "a", "b"))
        == expected
    )


def test_one_edit_candidates_match_brute_force(spark):
    def is_one_edit_apart(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        shorter, longer = sorted((a, b), key=len)
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    words = [
        "".join(w) for size in range(5) for w in itertools.product("aé 𝔸", repeat=size)
    ]
    known = random.Random(3).sample(words[1:], 60)
    unknown = sorted(set(words) - set(known))
    candidates = {
        word: [other for other in known if is_one_edit_apart(word, other)]
        for word in unknown
    }
    input_dfs = [
        make_df(spark, "word string", [(word,) for word in side])
        for side in (unknown, known)
    ]
    expected = [
        (word, len(matches), min(matches))
        for word, matches in candidates.items()
        if matches
    ]
    assert rows(one_edit_candidates(*input_dfs, "word")) == expected
