"""Parent-child hierarchies of any depth, including cycles and missing parents.

The multi-level operators use pointer doubling: each iteration replaces a node's link with its
target's link, so a hierarchy of depth d needs about log2(d) joins and never more than one row
per node. Every iteration is written to shared storage, which truncates lineage and lets
adaptive query execution split the skewed partition of a parent with very many children.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hayloft.operators.frames import union_by_name
from hayloft.operators.skew import optional_lookup
from hayloft.scratch import Workspace, materialize

ROOTED = "rooted"
ORPHAN = "orphan"
LOOP = "loop"


def with_parent_label(nodes: DataFrame, key: str, parent: str, label: str) -> DataFrame:
    """Add `parent_<label>`, the direct parent's label; null for a root or a missing parent."""
    parents = nodes.select(
        F.col(key).alias(parent), F.col(label).alias(f"parent_{label}")
    )
    return optional_lookup(nodes, parents, parent, spread_by=key)


def trace_to_roots(
    nodes: DataFrame, key: str, parent: str, label: str | None = None
) -> DataFrame:
    """Trace each node's ancestor chain to a root, a missing parent or a cycle.

    Returns the key and

    - `state`: 'rooted' if the chain ends at a null parent, 'orphan' if it ends at a missing
      key, 'loop' if it enters a cycle;
    - `top`: the root, or the missing key; null for a cycle;
    - `depth`: the number of steps to `top`; null for a cycle;
    - `path`: for a rooted node, the `label`s from the root down; empty without `label`.
    """
    is_root = F.col(parent).isNull()
    current_df = nodes.select(
        F.col(key).alias("node"),
        F.when(is_root, ROOTED).alias("state"),
        F.coalesce(parent, key).alias("top"),
        (~is_root).cast("int").alias("depth"),
        (F.array(label) if label else F.array().cast("array<string>")).alias("path"),
    )
    is_resolved = F.col("state").isNotNull()
    resolved_dfs = [current_df.filter(is_resolved)]
    with Workspace(nodes.sparkSession) as workspace:
        while True:
            pending_df = current_df.filter(~is_resolved)
            current_df = workspace.keep(
                _advance_to_ancestors(
                    pending_df, union_by_name([*resolved_dfs, pending_df])
                )
            )
            resolved_dfs.append(current_df.filter(is_resolved))
            resolved_count, total_count = current_df.agg(
                F.count("state"), F.count("*")
            ).first()
            # The pending node nearest a chain's end always resolves, so no progress means only cycles remain.
            if resolved_count in (0, total_count):
                break
        cyclic_df = current_df.filter(~is_resolved).select(
            "node", F.lit(LOOP).alias("state")
        )
        path = F.when(F.col("state") == ROOTED, F.col("path"))
        traced_df = union_by_name([*resolved_dfs, cyclic_df]).withColumn("path", path)
        return materialize(traced_df.withColumnRenamed("node", key))


def _advance_to_ancestors(pending_df: DataFrame, all_nodes: DataFrame) -> DataFrame:
    ancestors = all_nodes.select(
        F.col("node").alias("top"), F.struct("*").alias("above")
    )
    return pending_df.join(ancestors, "top", "left").select(
        "node",
        F.when(F.col("above").isNull(), ORPHAN)
        .otherwise(F.col("above.state"))
        .alias("state"),
        F.coalesce("above.top", "top").alias("top"),
        (F.col("depth") + F.zeroifnull("above.depth")).alias("depth"),
        F.concat("above.path", "path").alias("path"),
    )


def subtree_totals(
    nodes: DataFrame, key: str, parent: str, value_col: str
) -> DataFrame:
    """Return the `size` of each node's subtree and the `total` of `value_col` over it.

    A subtree is the node and all its descendants. Each member counts once, so the nodes in a
    cycle share one subtree. Ancestor-descendant pairs are never enumerated: after k iterations
    a node holds the sum over its descendants fewer than 2**k steps away.
    """
    with Workspace(nodes.sparkSession) as workspace:
        links = workspace.keep(
            nodes.select(
                F.col(key).alias("node"),
                F.col(parent).alias("link"),
                F.col(key).alias("lowest"),
                F.lit(1).cast("long").alias("size"),
                F.col(value_col).alias("total"),
            )
        )
        target_count = None
        while True:
            previous_links, links = links, workspace.keep(
                _propagate_and_double_links(links)
            )
            workspace.release(previous_links)
            previous_target_count = target_count
            target_count, lowered_count = links.agg(
                F.count_distinct("link"), F.count_if("lowered")
            ).first()
            # Once the set of link targets stops shrinking, it contains exactly the nodes in cycles.
            if target_count == 0 or (
                target_count == previous_target_count and lowered_count == 0
            ):
                break
        if target_count:
            node_values = nodes.select(F.col(key).alias("node"), value_col)
            links = _aggregate_loop_totals(workspace, links, node_values, value_col)
        return materialize(links.select(F.col("node").alias(key), "size", "total"))


def _propagate_and_double_links(links: DataFrame) -> DataFrame:
    """Add each node's sums to its link target, then double the distance each link spans.

    `lowest` is the smallest key visited so far. In a cycle it converges to the cycle's ID.
    """
    ancestors = links.select(
        F.col("node").alias("link"), F.struct("link", "lowest").alias("ahead")
    )
    incoming_totals = links.groupBy(F.col("link").alias("node")).agg(
        F.sum("size").alias("more_size"), F.sum("total").alias("more_total")
    )
    return (
        optional_lookup(links, ancestors, "link", spread_by="node")
        .join(incoming_totals, "node", "left")
        .select(
            "node",
            F.col("ahead.link").alias("link"),
            F.least("lowest", "ahead.lowest").alias("lowest"),
            (F.col("ahead.lowest") < F.col("lowest")).alias("lowered"),
            _add_to_column("size", "more_size"),
            _add_to_column("total", "more_total"),
        )
    )


def _add_to_column(column: str, increment_col: str) -> Column:
    return (F.col(column) + F.zeroifnull(increment_col)).alias(column)


def _aggregate_loop_totals(
    workspace: Workspace, links: DataFrame, node_values: DataFrame, value_col: str
) -> DataFrame:
    """Assign every node in a cycle the totals over all nodes that reach that cycle."""
    targets = links.select(F.col("link").alias("node")).distinct()
    cycle_nodes = links.join(targets, "node", "left_semi").select("node", "lowest")
    cycle_totals = (
        links.join(node_values, "node")
        .groupBy(F.col("link").alias("node"))
        .agg(F.count("*").alias("size"), F.sum(value_col).alias("total"))
        .join(cycle_nodes, "node")
        .groupBy("lowest")
        .agg(F.sum("size").alias("size"), F.sum("total").alias("total"))
    )
    cycle_node_totals = cycle_nodes.join(workspace.keep(cycle_totals), "lowest")
    return union_by_name([links.join(targets, "node", "left_anti"), cycle_node_totals])
