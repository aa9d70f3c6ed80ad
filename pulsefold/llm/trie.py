"""Build a prefix trie of conversations to find shared prefixes and how much text they save.

The construction uses the recursion of van Emde Boas (1975). Every path in a forest is split at half
the forest's height, and each prefix is hashed to a node id. The distinct prefixes form the upper
trie, and the suffixes form a lower forest under each id. Both have half the height and share one
table, so they are built together and a height of h takes log h shuffles. Identical paths are merged
before each shuffle, so a common prefix contributes only one row per task.

Subtree totals are then propagated upward: each lower forest's totals are added to the nodes of the
prefix above it. Exactly one split separates a node from any of its descendants, so each descendant
is counted once.

Turns and nodes are identified by 128 bits of SHA-256, so no text is shuffled. The number of steps
per row is also bounded: in a longer path, each step represents a whole chunk of turns.
"""

import hashlib
import itertools
from collections.abc import Iterator
from functools import reduce
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsefold.llm.columns import null_to_empty
from pulsefold.operators.groups import (
    GroupPartitioner,
    Sizes,
    earlier,
    compute_group_sizes,
)
from pulsefold.operators.joins import null_safe_join
from pulsefold.workspace import materialize

ROOT_NODE = b""

_DIGEST_BATCH_SIZE = 10_000


class Trie(NamedTuple):
    """A trie's `nodes` table, and an `ends` table mapping each `conv_id` to its final `node`.

    Each `node` has a `parent`, a `depth`, `n_children` and the `turn_digest` of its last turn.
    `n_convs` counts the conversations that pass through it, `conv_id` is their minimum id, and
    `parent_conv_id` is the parent's minimum id. `n_leaves` and `saved_chars` are totals over the
    subtree, including the node itself. `saved_chars` counts the code points repeated by every
    conversation after the first at each node.
    """

    nodes: DataFrame
    ends: DataFrame


class _Tier(NamedTuple):
    """Conversations packed into chunks (`stretches`) of `steps`, each up to `stride` turns long."""

    stride: int
    stretches: DataFrame


def turn_digest() -> Column:
    """Return the digest of a row's `role` and `text`, used to look up a node's last turn."""
    role = null_to_empty("role")
    return _digest(F.concat_ws(":", F.octet_length(role), role, null_to_empty("text")))


def build_trie(
    turns: DataFrame, conversations: DataFrame | None = None, width: int = 1024
) -> Trie:
    """Build a trie from rows with `conv_id`, `turn`, `role` and `text` columns.

    `conversations` may supply additional `conv_id` values; those without turns end at the root.
    `width` is the maximum steps per row. It must be a power of two and does not affect the result.

    Turns are sorted ascending, nulls first, with ties broken by digest. A null role or text is
    treated as empty, and a duplicate row counts as another turn. Rows with a null id form one
    conversation, which is a node's minimum `conv_id` only if no other passes through that node.
    With no conversations the trie has no nodes, not even a root.
    """
    if width < 2 or width.bit_count() != 1:
        raise ValueError("The width must be a power of two, and at least 2")
    tiers, max_length = _build_tiers(turns, width)
    packed_convs = reduce(
        DataFrame.union, (_select_tier_conversations(tier, width) for tier in tiers)
    )
    paths = materialize(
        _reduce_paths_to_edges(
            _to_root_paths(packed_convs.limit(0)), 1 << max_length.bit_length(), tiers
        )
    )

    end_nodes = paths.select("end", "ending").toDF("node", "digest").dropna().distinct()
    ends = packed_convs.join(end_nodes, "digest").select("conv_id", "node")
    conv_ids = packed_convs.select("conv_id")
    if conversations is not None:
        supplied_ids = conversations.select(F.col("conv_id").cast("long")).distinct()
        empty_convs = materialize(
            null_safe_join(supplied_ids, conv_ids, ["conv_id"], "anti")
        )
        ends = ends.union(empty_convs.withColumn("node", F.lit(ROOT_NODE)))
        conv_ids = conv_ids.union(empty_convs)
    return Trie(
        _propagate_subtree_totals(materialize(_build_nodes(paths, conv_ids)), paths),
        ends,
    )


def compute_end_node_digests(ends: DataFrame) -> DataFrame:
    """Return `ends_sha256` for each `node` in `ends`: the hash of its sorted, comma-joined ids.

    Null ids are excluded. Ids are serialized in pages, in parallel. Only the hashing is
    sequential, and it consumes one page at a time.
    """
    joined_ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    )
    pages = ends.dropna().groupBy("node", F.shiftright("conv_id", 10).alias("page"))
    serialized_pages = pages.agg(joined_ids.alias("ids"))
    sorted_pages = serialized_pages.repartition("node").sortWithinPartitions(
        "node", "page"
    )

    def hash_pages(rows: Iterator[tuple[bytes, str]]) -> Iterator[dict]:
        for node, node_pages in itertools.groupby(rows, itemgetter(0)):
            digest = hashlib.sha256(next(node_pages)[1].encode())
            for _, ids in node_pages:
                digest.update(f",{ids}".encode())
            yield {"node": node, "ends_sha256": digest.hexdigest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = hash_pages(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        while records := list(itertools.islice(digests, _DIGEST_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(records)

    return sorted_pages.drop("page").mapInArrow(
        hash_partition, "node binary, ends_sha256 string"
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def _combine_digests(digests: Column) -> Column:
    return _digest(F.array_join(digests.cast("array<string>"), ""))


def _build_tiers(turns: DataFrame, width: int) -> tuple[list[_Tier], int]:
    """Pack turns into chunks, tier by tier, until the longest conversation fits in one row."""
    hashed_turns = materialize(
        turns.select(
            F.col("conv_id").cast("long"),
            "turn",
            turn_digest().alias("digest"),
            F.length(null_to_empty("text")).cast("long").alias("chars"),
            F.lit(1).cast("long").alias("length"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    sizes = compute_group_sizes(hashed_turns, ["conv_id"])
    tiers = [
        _Tier(
            1,
            _pack_chunks(
                _assign_turn_positions(hashed_turns, sizes, width), width, "turn"
            ),
        )
    ]
    while (stride := tiers[-1].stride * width) <= sizes.largest:
        tiers.append(_Tier(stride, _pack_chunks(tiers[-1].stretches, width, "place")))
    return tiers, sizes.largest


def _assign_turn_positions(turns: DataFrame, sizes: Sizes, width: int) -> DataFrame:
    """Number the turns of conversations that span multiple chunks. All others get `place` 0."""
    unnumbered = turns.withColumn("place", F.lit(0).cast("long"))
    if sizes.largest <= width:
        return unnumbered
    is_long = sizes.larger_than(width)
    numbered = GroupPartitioner.of_size(sizes).attach(
        turns.filter(is_long), ["turn", "digest", "row"], place=earlier(F.sum, "length")
    )
    return unnumbered.filter(~is_long).unionByName(numbered.fillna({"place": 0}))


def _pack_chunks(steps: DataFrame, width: int, order_col: str) -> DataFrame:
    step = F.struct("digest", "chars").alias("step")
    sorted_steps = F.sort_array(F.collect_list(F.struct(order_col, step)))["step"]
    packed = steps.groupBy(
        "conv_id", F.shiftright("place", width.bit_length() - 1)
    ).agg(sorted_steps, F.sum("length"), F.sum("chars"))
    chunks = packed.toDF("conv_id", "place", "steps", "length", "chars")
    return materialize(
        chunks.withColumn("digest", _combine_digests(F.col("steps.digest")))
    )


def _select_tier_conversations(tier: _Tier, width: int) -> DataFrame:
    """Select the conversations that fit in one row of this tier but not of the tier below."""
    return _filter_by_length(tier, tier.stride, tier.stride * width)


def _filter_by_length(
    tier: _Tier, min_length: int, max_length_exclusive: int
) -> DataFrame:
    return tier.stretches.filter(
        (F.col("place") == 0)
        & F.col("length").between(min_length, max_length_exclusive - 1)
    )


def _to_root_paths(conversations: DataFrame) -> DataFrame:
    """Convert complete conversations to paths that start at the root.

    A path belongs to the forest under each of its `roots`. It starts below the last root, at
    `depth`, and has `length` turns. If it reaches the bottom of its forest, `end` is the id of its
    last node. `ending` is the digest of the conversations that end with it. A path with a non-null
    `graft` is a trace: it only records the prefix above that split, excluding the split node, and
    contributes no conversations.
    """
    null_binary = F.lit(None).cast("binary")
    return conversations.select(
        F.array(F.lit(ROOT_NODE)).alias("roots"),
        F.lit(0).cast("long").alias("depth"),
        "steps",
        "length",
        null_binary.alias("end"),
        F.col("digest").alias("ending"),
        null_binary.alias("graft"),
        F.lit(1).cast("long").alias("n_convs"),
        "conv_id",
    )


def _reduce_paths_to_edges(
    paths: DataFrame, height: int, tiers: list[_Tier]
) -> DataFrame:
    """Recursively reduce forests of the given `height` to single edges.

    Each conversation is added at the first level that splits it. Duplicate edges are left
    unmerged, since they are merged into nodes later.
    """
    if height == 1:
        return paths
    half_height = height // 2
    if half_height < tiers[-1].stride:
        tiers = tiers[:-1]
        paths = _expand_last_step(paths, tiers[-1])
    active_paths = paths.unionByName(
        _to_root_paths(_filter_by_length(tiers[-1], half_height, height))
    )
    subpaths = _split_paths(active_paths, half_height, tiers[-1].stride)
    return _reduce_paths_to_edges(
        _merge(subpaths) if half_height > 1 else subpaths, half_height, tiers
    )


def _expand_last_step(paths: DataFrame, tier: _Tier) -> DataFrame:
    """Expand each path's single remaining step into the steps it represents in `tier`."""
    steps_by_digest = tier.stretches.select("digest", "steps").distinct()
    keyed_paths = paths.withColumn("digest", F.col("steps")[0]["digest"]).drop("steps")
    return keyed_paths.join(steps_by_digest, "digest").drop("digest")


def _split_paths(paths: DataFrame, half_height: int, stride: int) -> DataFrame:
    """Split paths after `half_height` turns, hash the prefixes, and trace those with a suffix."""
    half_steps = half_height // stride
    split_node = F.col("cut")
    has_suffix = F.col("length") > half_height
    prefix = F.slice("steps", 1, half_steps)
    prefix_id = _combine_digests(
        F.array_prepend(prefix["digest"], F.element_at("roots", -1))
    )
    upper = {
        "steps": prefix,
        "length": F.least("length", F.lit(half_height)),
        "end": split_node,
        "ending": F.when(~has_suffix, F.col("ending")),
    }
    lower = {
        "roots": F.array_append("roots", split_node),
        "depth": F.col("depth") + half_height,
        "steps": F.slice("steps", half_steps + 1, half_steps),
        "length": F.col("length") - half_height,
    }
    trace = upper | {
        "roots": F.slice("roots", -1, 1),
        "length": upper["length"] - 1,
        "graft": split_node,
    }

    def build_path(**overrides: Column) -> Column:
        return F.struct(
            *[
                overrides.get(field, F.col(field)).alias(field)
                for field in paths.columns
            ]
        )

    subpaths = F.array(
        build_path(**upper),
        F.when(has_suffix, build_path(**lower)),
        F.when(has_suffix & F.isnull("graft"), build_path(**trace)),
    )
    with_split_node = paths.withColumn(
        "cut", F.when(F.col("length") >= half_height, prefix_id)
    )
    return with_split_node.select(F.inline(subpaths)).filter(F.col("length") > 0)


def _merge(df: DataFrame) -> DataFrame:
    """Merge otherwise identical rows, summing `n_convs` and keeping the minimum `conv_id`."""
    return df.groupBy(*df.drop("n_convs", "conv_id").columns).agg(
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")
    )


def _build_nodes(edges: DataFrame, conv_ids: DataFrame) -> DataFrame:
    non_root_nodes = edges.filter(F.isnull("graft")).select(
        F.col("end").alias("node"),
        "roots",
        (F.col("depth") + 1).alias("depth"),
        F.inline("steps").alias("turn_digest", "chars"),
        "n_convs",
        "conv_id",
    )
    root_cols = {
        "node": F.lit(ROOT_NODE),
        "depth": F.lit(0),
        "chars": F.lit(0),
        "n_convs": F.lit(1),
    }
    nodes = _merge(
        non_root_nodes.unionByName(
            conv_ids.withColumns(root_cols), allowMissingColumns=True
        )
    )
    return nodes.withColumn("parent", F.element_at("roots", -1))


def _propagate_subtree_totals(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Sum each forest's metrics and add the totals to its root and the root's traced ancestors."""
    child_counts = nodes.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children")
    )
    parents = nodes.select("node", "conv_id").toDF("parent", "parent_conv_id")
    metrics = {
        "n_leaves": F.isnull("n_children").cast("long"),
        "saved_chars": (F.col("n_convs") - 1) * F.col("chars"),
    }
    joined = nodes.join(parents, "parent", "left").join(child_counts, "node", "left")
    node_metrics = materialize(joined.withColumns(metrics).fillna({"n_children": 0}))

    def sum_metrics(df: DataFrame, key: str, prefix: str = "") -> DataFrame:
        return df.groupBy(key).agg(
            *[F.sum(name).alias(prefix + name) for name in metrics]
        )

    forest_totals = sum_metrics(
        node_metrics.withColumn("graft", F.explode("roots")), "graft"
    )
    ancestor_contributions = forest_totals.join(
        edges.select("graft", F.col("end").alias("node")), "graft"
    )
    contributions = ancestor_contributions.unionByName(
        forest_totals.withColumn("node", F.col("graft"))
    )
    descendant_totals = sum_metrics(contributions, "node", "grafted_")
    totals = [
        (F.col(n) + F.coalesce(f"grafted_{n}", F.lit(0))).alias(n) for n in metrics
    ]
    node_cols = ["node", "parent", "turn_digest", "conv_id", "depth", "parent_conv_id"]
    return node_metrics.join(descendant_totals, "node", "left").select(
        *node_cols, "n_convs", "n_children", *totals
    )
