"""Connected components by alternating large-star and small-star steps.

See Kiveris et al. (2014), "Connected components in MapReduce and beyond". The edge count never
grows, and a chain of n nodes takes about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsefold.operators.groups import GroupPartitioner, Sizes, group_aggregate
from pulsefold.workspace import materialize


def connected_components(raw_edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each `node` to its `component`, identified by the minimum node reachable from it.

    The minimum node of each component is omitted, as are nodes that have only self-loops.
    """
    edges = materialize(_canonicalize_edges(raw_edges, src_col, dst_col))
    while True:
        nodes = materialize(
            _symmetrize_edges(edges)
            .groupBy("node")
            .agg(
                F.count("*").alias("degree"),
                F.count_if(F.col("neighbour") < F.col("node")).alias("count"),
                F.min(F.least("node", "neighbour")).alias("lowest"),
            )
        )
        # At convergence, every node is either a star's centre or has it as its only neighbour.
        is_unconverged = (F.col("lowest") < F.col("node")) & (F.col("degree") > 1)
        num_unconverged, *size_stats = nodes.agg(
            F.count_if(is_unconverged), F.max("count"), F.sum("count")
        ).first()
        if not num_unconverged:
            return edges.withColumnRenamed("neighbour", "component")
        partitioner = GroupPartitioner.of_size(Sizes(nodes, ["node"], *size_stats))
        edges = materialize(_small_star(partitioner, _large_star(nodes, edges)))


def _canonicalize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return distinct edges directed from each `node` to a smaller `neighbour`."""
    endpoints = F.greatest(src_col, dst_col).alias("node"), F.least(
        src_col, dst_col
    ).alias("neighbour")
    return edges.select(*endpoints).filter("node != neighbour").distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _large_star(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours.

    Both join inputs are materialized, so adaptive query execution can split a skewed centre node.
    """
    centres = nodes.select(F.col("node").alias("neighbour"), "lowest")
    return edges.join(centres, "neighbour").select(
        "node", F.col("lowest").alias("neighbour")
    )


def _small_star(partitioner: GroupPartitioner, edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    edges_with_min = partitioner.attach(
        edges, lowest=group_aggregate(F.min, "neighbour")
    )
    members = edges_with_min.select(
        F.explode(F.array("node", "neighbour")).alias("member"), "lowest"
    )
    return _canonicalize_edges(members, "member", "lowest")
