"""All chat turns in this module are synthetic test data."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pulsefold.llm.queries import trie_summary
from pulsefold.llm.trie import (
    ROOT_NODE,
    build_trie,
    compute_end_node_digests,
    turn_digest,
)
from pulsefold.operators.groups import MAX_GROUP_ROWS_CONF
from tests.builders import make_df, sort_nulls_first, rows
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"


def hash_sorted_ids(ids) -> str:
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def reference_trie_results(conversations: dict[int | None, list[tuple]]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    results = []

    def visit(path: tuple, parent: int | None) -> tuple[int, int]:
        non_null_ids = [n for n in ids_by_prefix[path] if n is not None]
        child_stats = [
            visit((*path, turn), min(non_null_ids, default=None))
            for turn in children[path]
        ]
        leaf_count = sum(count for count, _ in child_stats) or 1
        node_saved_chars = (
            (len(ids_by_prefix[path]) - 1) * len(path[-1][1]) if path else 0
        )
        saved_chars = node_saved_chars + sum(chars for _, chars in child_stats)
        end_digest = hash_sorted_ids(
            n for n in non_null_ids if len(conversations[n]) == len(path)
        )
        stats = len(ids_by_prefix[path]), len(child_stats), leaf_count, saved_chars
        results.append(
            (min(non_null_ids, default=None), len(path), parent, *stats, end_digest)
        )
        return leaf_count, saved_chars

    visit((), None)
    return sort_nulls_first(results)


def make_turns_df(spark, conversations: dict):
    records = [
        (n, 3 * i, *turn)
        for n, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(records)
    return make_df(spark, SCHEMA, records)


@pytest.mark.parametrize("width", [4, 1024], ids=["three tiers", "one tier"])
def test_trie_matches_sequential_insertion(spark, width):
    rng = random.Random(width)
    conversations = {0: [("user", "a")] * 32}
    for conv_id in rng.sample(range(1, 5000), 250):
        prefix = rng.choice(list(conversations.values()))[: rng.randint(0, 36)]
        suffix = [
            (rng.choice("ab"), "é😀" * rng.randint(0, 1))
            for _ in range(rng.randint(0, 5))
        ]
        conversations[conv_id] = prefix + suffix
    conv_ids_df = make_df(spark, "conv_id long", [(n,) for n in conversations])
    trie = build_trie(make_turns_df(spark, conversations), conv_ids_df, width)
    result_df = trie.nodes.join(
        compute_end_node_digests(trie.ends), "node", "left"
    ).fillna(hash_sorted_ids([]))
    assert rows(
        result_df.drop("node", "parent", "turn_digest")
    ) == reference_trie_results(conversations)


def test_skewed_conversation_is_not_collected_into_one_row(spark, configure):
    configure({MAX_GROUP_ROWS_CONF: 20})
    conversations = {n: [("user", "hello"), ("bot", str(n % 7))] for n in range(1, 71)}
    conversations[0] = [("user", "hello"), *(("bot", str(n)) for n in range(69))]
    nodes = build_trie(make_turns_df(spark, conversations), width=16).nodes
    expected = [row[:-1] for row in reference_trie_results(conversations)]
    assert rows(nodes.drop("node", "parent", "turn_digest")) == expected


def test_skewed_end_node_ids_are_hashed_in_pages(spark):
    ids = range(-3000, 400_000, 3)
    conv_ids_df = spark.range(ids.start, ids.stop, ids.step).toDF("conv_id")
    ends_df = conv_ids_df.withColumn("node", F.lit(ROOT_NODE))
    assert rows(compute_end_node_digests(ends_df)) == [
        (ROOT_NODE, hash_sorted_ids(ids))
    ]


def test_tied_turns_sort_deterministically_and_nodes_join_back_to_text(spark):
    records = [(1, 0, "u", "a"), (1, 0, "u", "b"), (2, 5, "u", "b"), (2, 5, "u", "a")]
    turns = make_df(spark, SCHEMA, records)
    text_lookup_df = turns.select(turn_digest().alias("turn_digest"), "text").distinct()
    joined_df = build_trie(turns).nodes.join(text_lookup_df, "turn_digest")
    assert rows(joined_df, "text", "n_convs") == [("a", 2), ("b", 2)]


def test_tie_breaking_matches_for_single_row_and_multi_row_conversations(spark):
    prefix = [(None, "u", "a"), (None, "u", "b"), (0, "u", "c"), (0, "u", "d")]
    conversations = {1: prefix[:2], 2: prefix, 3: [(1, "u", "e"), *reversed(prefix)]}
    turns = make_df(
        spark, SCHEMA, [(n, *turn) for n in conversations for turn in conversations[n]]
    )
    nodes = build_trie(turns, width=4).nodes
    assert rows(nodes, "depth", "n_convs") == list(enumerate([3, 3, 3, 2, 2, 1]))
    assert rows(nodes, "depth", "saved_chars") == list(enumerate([6, 6, 4, 2, 1, 0]))


def test_edge_case_rows(spark):
    long_text = "x" * 2_000_000
    records = [
        *[(1, None, None, "a"), (1, -4, "u", None)],
        *[(2, 0, "", "a"), (2, 1, "u", ""), (2, 1, "u", "")],
        *[(3, 0, "a", ""), (4, 0, "1:a", "b"), (5, 0, "1", "a:b")],
        *[(6, 0, "u", long_text), (None, 0, "u", long_text), (None, 1, "u", "alone")],
    ]
    conversations = defaultdict(list, {9: []})
    for conv_id, _, role, text in records:
        conversations[conv_id].append((role or "", text or ""))
    turns = with_conflicting_columns(make_df(spark, SCHEMA, records))
    conv_ids_df = make_df(spark, "conv_id long", [(9,), (9,), (1,), (None,)])
    assert rows(trie_summary(turns, conv_ids_df)) == reference_trie_results(
        conversations
    )
    assert rows(trie_summary(turns.limit(0))) == []
