"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count
is logarithmic in path length, the edge count never increases, and no component is ever collected
into a single task. Every edge points from a ``node`` to a ``root`` with a lower id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, stack, when

from orderloom.distributed.joins import HotKeys, find_hot_keys, salted_join
from orderloom.sources.staging import release, stage


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum id in its connected component.

    A root maps to itself. Nodes with no edge to another node are omitted.
    """
    edges = stage(
        input_edges.where(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("root"),
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        hot_keys = find_hot_keys(_symmetrize_edges(edges), "node")
        previous_edges = edges
        edges = stage(_small_star(_large_star(edges, hot_keys), hot_keys))
        release(previous_edges)
    return edges.unionByName(edges.select(col("root").alias("node"), "root").distinct())


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "node", "root", "root", "node").alias("node", "other")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    degrees = by_node.agg(count("*").alias("degree"), F.min("other").alias("lowest"))
    return degrees.where((col("lowest") < col("node")) & (col("degree") > 1)).isEmpty()


def _large_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node's higher-id neighbours to the minimum id in its closed neighbourhood."""
    neighbours = _symmetrize_edges(edges)
    min_ids = neighbours.groupBy("node").agg(
        least(F.min("other"), "node").alias("lowest")
    )
    higher_neighbours = neighbours.where(col("other") > col("node"))
    return (
        salted_join(
            higher_neighbours, min_ids, "node", hot_left=hot_keys, scatter_by="other"
        )
        .select(col("other").alias("node"), col("lowest").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and all its roots to the minimum of those roots."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    src_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        salted_join(edges, min_roots, "node", hot_left=hot_keys, scatter_by="root")
        .select(src_node.alias("node"), col("lowest").alias("root"))
        .distinct()
    )
