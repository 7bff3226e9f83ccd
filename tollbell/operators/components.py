"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
edges never grows, and the number of iterations is polylogarithmic in the component size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tollbell.operators import skew
from tollbell.sources.scratch import materialize


def with_connected_component(
    df: DataFrame, node_col: str, input_edges: DataFrame
) -> DataFrame:
    """Add `component`: the smallest node reachable from each row's node via the edges (`a`, `b`).

    To avoid skew, the edges of a hot node (one with too many edges for a single task) are never
    shuffled by that node.
    """
    oriented_edges = input_edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges = materialize(oriented_edges.filter(F.col("high") != F.col("low")).distinct())
    while (stats := _get_graph_stats(edges)).has_chains:
        is_skewed = stats.most_links >= skew.HOT_KEY_ROWS
        hot_nodes = (
            skew.find_hot_keys(_explode_endpoints(edges).select("node"))
            if is_skewed
            else None
        )
        edges = materialize(_small_star(_large_star(edges, hot_nodes), hot_nodes))
    components = edges.select(
        F.col("high").alias(node_col), F.col("low").alias("component")
    )
    return df.join(components, node_col, "left").withColumn(
        "component", F.coalesce("component", node_col)
    )


def _get_min_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(join_key)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame, hot_nodes: DataFrame | None) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew.skew_join(
        edges, _get_min_neighbour(edges, "low"), "low", hot_nodes, "left"
    )
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame, hot_nodes: DataFrame | None) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = skew.skew_join(edges, _get_min_neighbour(edges, "high"), "high", hot_nodes)
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    return edges.select(F.posexplode(F.array("low", "high")).alias("is_high", "node"))


def _get_graph_stats(edges: DataFrame) -> Row:
    """Return whether any node has both a smaller neighbour and another edge, and the maximum degree."""
    node_aggs = [F.max("is_high").alias("is_high"), F.count("*").alias("n")]
    in_chain = (F.col("is_high") == 1) & (F.col("n") > 1)
    graph_aggs = [
        F.bool_or(in_chain).alias("has_chains"),
        F.max("n").alias("most_links"),
    ]
    return (
        _explode_endpoints(edges)
        .groupBy("node")
        .agg(*node_aggs)
        .agg(*graph_aggs)
        .first()
    )
