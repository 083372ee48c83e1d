"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

A row maps to the first virtual node at or after the hash of its key. No shard exceeds its
capacity: rows whose home shard is full overflow clockwise to the next node with spare capacity.

Placement needs only the row count of each arc of the ring. The plan is built from those counts,
so its size depends on the ring rather than the data, and Spark then applies it to the rows.
"""

import hashlib
import math
from collections import deque
from collections.abc import Iterator, Mapping
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hayloft.llm.expressions import (
    broadcast_if_small,
    literal_table,
    pack_row,
    unpack_row,
)
from hayloft.operators.skew import get_shuffle_partitions

RING_BITS = 48


class Arc(NamedTuple):
    """The inclusive hash range from `first` to `last`, owned by a virtual node of `shard`."""

    first: int
    last: int
    shard: int


class Placement(NamedTuple):
    """Assignment of an arc's rows ranked in [`start`, `stop`) to `shard`, from `first_slot` on."""

    arc: int
    start: int
    stop: int
    shard: int
    first_slot: int


def with_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    virtual_nodes: int = 128,
    slack: float = 0.0,
) -> DataFrame:
    """Add `shard`, `slot` (consecutive from 0 within the shard) and the key's `home_shard`.

    With `slack` 0, shard row counts differ by at most one. Otherwise a shard holds up to
    `1 + slack` times the mean, and fewer rows are reassigned. Only rows that exceed their home
    shard's capacity are ever reassigned.

    The result is independent of input order and partitioning. Null keys are treated like any
    other, duplicate rows get distinct slots, and hot keys are spread across tasks and shards.
    `df` is read several times, so it must be deterministic.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "Shards and virtual nodes must be positive, and slack not negative."
        )
    arcs = build_hash_ring(num_shards, virtual_nodes)
    with_arcs = _assign_arcs(df, key, arcs)
    # Collects at most one row per arc.
    arc_sizes = dict(with_arcs.groupBy("arc").count().collect())
    placements = list(
        plan_placements(
            arcs,
            arc_sizes,
            _shard_capacities(sum(arc_sizes.values()), num_shards, slack),
        )
    )
    plan = literal_table(
        df.sparkSession,
        placements,
        "arc int, start long, stop long, shard int, first_slot long",
    )
    assigned = (
        _rank_within_arcs(with_arcs)
        .join(broadcast_if_small(plan, len(placements)), "arc")
        .filter((F.col("start") <= F.col("rank")) & (F.col("rank") < F.col("stop")))
        .withColumn("slot", F.col("first_slot") + F.col("rank") - F.col("start"))
    )
    shard_columns = ["shard", "slot", "home_shard"]
    return assigned.select(*unpack_row(df, shard_columns), *shard_columns)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of `with_shards` as Parquet, partitioned by shard and sorted by slot."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def build_hash_ring(num_shards: int, virtual_nodes: int) -> list[Arc]:
    """Return the ring's arcs in clockwise order. A shard's nodes do not depend on other shards."""
    owners = {}
    for shard in range(num_shards):
        for node in range(virtual_nodes):
            digest = hashlib.blake2b(
                f"{shard}/{node}".encode(), digest_size=RING_BITS // 8
            )
            owners.setdefault(int.from_bytes(digest.digest()), shard)
    # Positions after the last node wrap around to the first.
    owners.setdefault(2**RING_BITS - 1, owners[min(owners)])
    ends = sorted(owners)
    return [
        Arc(prev_end + 1, end, owners[end]) for prev_end, end in zip([-1, *ends], ends)
    ]


def plan_placements(
    arcs: list[Arc], arc_sizes: Mapping[int, int], capacity: list[int]
) -> Iterator[Placement]:
    """Assign rows to their home shards, then move overflow clockwise to shards with capacity."""
    load = [0] * len(capacity)

    def allocate(arc: int, start: int, shard: int) -> Placement:
        stop = min(arc_sizes.get(arc, 0), start + capacity[shard] - load[shard])
        placement = Placement(arc, start, stop, shard, load[shard])
        load[shard] += stop - start
        return placement

    home_placements = {
        index: allocate(index, 0, arc.shard) for index, arc in enumerate(arcs)
    }
    yield from (placement for placement in home_placements.values() if placement.stop)
    overflow = deque()
    for index, arc in chain(enumerate(arcs), enumerate(arcs)):
        if (home := home_placements.pop(index, None)) and home.stop < arc_sizes.get(
            index, 0
        ):
            overflow.append((index, home.stop))
        while overflow and load[arc.shard] < capacity[arc.shard]:
            placement = allocate(*overflow.popleft(), arc.shard)
            yield placement
            if placement.stop < arc_sizes[placement.arc]:
                overflow.appendleft((placement.arc, placement.stop))


def _shard_capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil(num_rows * (1 + slack) / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def _assign_arcs(df: DataFrame, key: str, arcs: list[Arc]) -> DataFrame:
    """Assign each `row` to its `arc` using an equi-join on equal-width cells of the ring."""
    cell_bits = RING_BITS - len(arcs).bit_length()
    arc_lookup = literal_table(
        df.sparkSession,
        ((index, *arc) for index, arc in enumerate(arcs)),
        "arc int, first long, last long, home_shard int",
    )
    cells = F.sequence(
        F.shiftright("first", cell_bits), F.shiftright("last", cell_bits)
    )
    arc_lookup = broadcast_if_small(
        arc_lookup.withColumn("cell", F.explode(cells)), 3 * len(arcs)
    )
    position = F.shiftrightunsigned(F.xxhash64(key), 64 - RING_BITS)
    return (
        df.select(pack_row(), position.alias("position"))
        .withColumn("cell", F.shiftright("position", cell_bits))
        .join(arc_lookup, "cell")
        .filter(F.col("position").between(F.col("first"), F.col("last")))
        .select("row", "arc", "home_shard")
    )


def _rank_within_arcs(df: DataFrame) -> DataFrame:
    """Add a consecutive per-arc `rank` in row hash order, without sorting an arc in one task.

    The leading hash bits split each arc into stripes. Only row counts are combined across stripes.
    """
    stripe_bits = min(get_shuffle_partitions(df).bit_length(), 10)
    hashed = df.withColumn("order", F.xxhash64(F.to_json("row")))
    striped = hashed.withColumn("stripe", F.shiftright("order", 64 - stripe_bits))
    running_count = F.sum("count").over(Window.partitionBy("arc").orderBy("stripe"))
    offsets = (
        striped.groupBy("arc", "stripe")
        .count()
        .withColumn("before", running_count - F.col("count"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("arc", "stripe").orderBy("order")
    )
    return (
        striped.withColumn("number", row_number)
        .join(offsets, ["arc", "stripe"])
        .select(
            "row",
            "arc",
            "home_shard",
            (F.col("before") + F.col("number") - 1).alias("rank"),
        )
    )
