"""Connected components of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hayloft.scratch import Workspace, materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each `node` that has a neighbour to its `component`, identified by its smallest node.

    Each iteration links every node to its smallest neighbour, contracts the resulting trees
    into their roots, and keeps only the edges between different trees. The number of trees at
    least halves every two iterations, and no task ever holds a whole component.
    """
    with Workspace(edges.sparkSession) as workspace:
        active_edges = workspace.keep(_canonicalise_edges(edges, src_col, dst_col))
        assignments = active_edges.limit(0)
        while not active_edges.isEmpty():
            parents = workspace.keep(
                active_edges.groupBy("high").agg(F.min("low").alias("low"))
            )
            roots = _compress_paths(workspace, parents)
            assignments = _relabel_nodes(assignments, "low", roots).unionByName(roots)
            contracted = _relabel_nodes(
                _relabel_nodes(active_edges, "high", roots), "low", roots
            )
            previous_edges, active_edges = active_edges, workspace.keep(
                _canonicalise_edges(contracted, "high", "low")
            )
            workspace.release(previous_edges, parents)
        node = F.explode(F.array("high", "low")).alias("node")
        return materialize(
            assignments.select(node, F.col("low").alias("component")).distinct()
        )


def _canonicalise_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    return (
        edges.filter(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("high"),
            F.least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )


def _compress_paths(workspace: Workspace, parents: DataFrame) -> DataFrame:
    """Map every node in a forest to its root using pointer doubling."""
    while True:
        joined_df = workspace.keep(
            parents.join(parents.toDF("low", "next"), "low", "left")
        )
        parents = joined_df.select("high", F.coalesce("next", "low").alias("low"))
        if joined_df.filter(F.col("next").isNotNull()).isEmpty():
            return parents


def _relabel_nodes(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined_df = df.join(roots.toDF(column, "_root"), column, "left")
    return joined_df.withColumn(column, F.coalesce("_root", column)).drop("_root")
