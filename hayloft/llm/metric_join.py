"""An exact set similarity self-join using metric-space partitioning on Jaccard distance.

A region is a logical partition that holds primary members (`is_resident`) and replicas, and must
find every match of each primary member. A region too large for one task is split around pivots.
Each primary member is assigned to the Voronoi cell of its nearest pivot, and every member is also
replicated to cells whose boundary is nearby: by the triangle inequality, a match of a cell's
primary member is at most twice the join radius further from that cell's pivot than from its own.
The cells become new regions and are split recursively.

Unrelated texts are all at distance 1 from each other, so they would be replicated to every cell. A
virtual pivot at distance `OUTER` from every set gives them a separate cell, far from the others.

A large cluster of near duplicates is too dense to benefit from splitting. In that case the triangle
inequality guarantees matches instead of ruling them out: members within about half the radius of
the region's centre (the *core*) all match each other, so they are counted without being compared.
Only pairs involving a non-core member (`rim` in column names) are compared, in tiles.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hayloft.llm.expressions import let
from hayloft.operators.frames import union_by_name
from hayloft.scratch import Workspace

# Half the maximum distance, which is the smallest value that satisfies the triangle inequality.
OUTER = 0.5
# A set's weight is 1 plus its shingle count divided by this value, rounded down.
SHINGLES_PER_WEIGHT = 8192
# A cell with more than this fraction of its parent region's weight is tiled instead of split again.
STALLED_SHARE = 0.5
# Sample size for computing a region's centre: the shingles found in most of the sampled members.
CENTRE_VOTERS = 9
# Pads the replication windows to absorb rounding error. Match checks use exact integer arithmetic.
_TOLERANCE = 1e-9
_MATRIX_COLUMNS = 8192
_TILE = ("region", "row", "column")


def join_regions(
    workspace: Workspace,
    members: DataFrame,
    threshold: Fraction,
    capacity: int,
    pivots: int,
) -> DataFrame:
    """Find all matches within each region, aggregated per primary member and task.

    `members` holds each set's `id`, `shingles`, number of `copies`, `region` and `earlier` (its
    preceding regions). Two sets that share an earlier region are compared only in that region.

    Returns `id`, `links` (total copies of the matching sets found in the task) and `leader` (the
    smallest id reachable through those matches). The edges from `id` to `leader` produce the same
    connected components as the matching pairs.
    """
    weight = (F.size("shingles") / SHINGLES_PER_WEIGHT).cast("long") + 1
    members = members.withColumns(
        {
            "is_resident": F.lit(True),
            "weight": weight,
            "parent_load": F.lit(float("inf")),
        }
    )
    is_oversized = F.col("load") > capacity
    has_shrunk = F.col("load") <= STALLED_SHARE * F.col("parent_load")
    should_split = is_oversized & has_shrunk
    is_stalled = is_oversized & ~has_shrunk
    results = []
    current_level = workspace.keep(members)
    while True:
        regions = workspace.keep(_compute_region_weights(current_level))
        num_to_split, num_stalled = regions.agg(
            F.count_if(should_split), F.count_if(is_stalled)
        ).first()
        members_with_load = current_level.drop("parent_load").join(regions, "region")
        to_compare = members_with_load.filter(~is_oversized).withColumn(
            "answers", F.lit(True)
        )
        if num_stalled:
            stalled_members = _with_core_membership(
                workspace, members_with_load.filter(is_stalled), threshold
            )
            results.append(workspace.keep(_links_within_cores(stalled_members)))
            to_compare = to_compare.unionByName(
                _split_non_core_comparisons(stalled_members).select(to_compare.columns)
            )
        results.append(workspace.keep(_join_tiles(to_compare, threshold, capacity)))
        if not num_to_split:
            workspace.release(current_level, regions)
            return union_by_name(results)
        to_split = workspace.keep(members_with_load.filter(should_split))
        workspace.release(current_level, regions)
        region_pivots = workspace.keep(_select_pivots(to_split, pivots))
        current_level = workspace.keep(
            _cells(to_split.join(region_pivots, "region"), float(1 - threshold))
        )
        workspace.release(to_split, region_pivots)


def _compute_region_weights(members: DataFrame) -> DataFrame:
    """Sum the weights per region, skipping regions with no primary member or only one member."""
    return (
        members.groupBy("region")
        .agg(
            F.sum("weight").alias("load"),
            F.sum(F.when(F.col("is_resident"), F.col("weight"))).alias("resident_load"),
            F.max("parent_load").alias("parent_load"),
            F.count("*").alias("size"),
        )
        .filter((F.col("resident_load") > 0) & (F.col("size") > 1))
    )


def _sample_members(members: DataFrame, sample_size: int) -> DataFrame:
    """Sample each region's members by hash. Each task applies the limit before the shuffle."""
    window = Window.partitionBy("region").orderBy(F.xxhash64("region", "id"), "id")
    return members.withColumn("draw", F.row_number().over(window)).filter(
        F.col("draw") <= sample_size
    )


def _select_pivots(members: DataFrame, pivots: int) -> DataFrame:
    ordered_pivots = F.sort_array(F.collect_list(F.struct("draw", "shingles")))[
        "shingles"
    ]
    sample = _sample_members(members.filter("is_resident"), pivots)
    return sample.groupBy("region").agg(ordered_pivots.alias("pivots"))


def _cells(members: DataFrame, radius: float) -> DataFrame:
    """Assign each member to its Voronoi cell and replicate it to cells whose window includes it."""

    def jaccard_distance(pivot: Column) -> Column:
        total_size = F.size("shingles") + F.size(pivot)
        return 2 - total_size / (
            total_size - F.size(F.array_intersect("shingles", pivot))
        )

    distances = F.array_append(F.transform("pivots", jaccard_distance), OUTER)
    with_distances = members.select(
        "*", F.explode(F.array(distances)).alias("distances")
    )
    min_distance = F.array_min("distances")
    is_nearest_cell = F.col("cell") == F.array_position("distances", min_distance) - 1
    # Primary members are at most `OUTER` from their pivot, which also bounds the window.
    max_distance = F.least(min_distance + 2 * radius, F.lit(OUTER + radius))
    # The distance to the virtual pivot is constant, so its window is half as wide.
    max_distance = F.when(
        F.col("cell") == F.size("distances") - 1, min_distance + radius
    ).otherwise(max_distance)
    return (
        with_distances.select("*", F.posexplode("distances").alias("cell", "distance"))
        .filter(F.col("distance") <= max_distance + _TOLERANCE)
        .select(
            "id",
            "shingles",
            "copies",
            "earlier",
            "weight",
            F.concat_ws("/", "region", "cell").alias("region"),
            (F.col("is_resident") & is_nearest_cell).alias("is_resident"),
            F.col("load").cast("double").alias("parent_load"),
        )
    )


def _with_core_membership(
    workspace: Workspace, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Add the `in_core` flag and per-region totals for core and non-core members.

    The centre shingles present in both of two sets give a lower bound on their intersection. A set
    is in the core if that bound meets the threshold for any other set equally close to the centre.
    If most members share an earlier region, the core is instead all members from that region, and
    `counted_earlier` marks their matches as already counted.
    """
    centres = workspace.keep(
        _sample_members(members, CENTRE_VOTERS)
        .groupBy("region")
        .agg(F.collect_list(F.struct("shingles", "earlier")).alias("voters"))
        .select(
            "region",
            _majority_elements(F.col("voters.shingles")).alias("centre"),
            F.get(_majority_elements(F.col("voters.earlier")), 0).alias("met_in"),
        )
    )
    intersection_size, centre_size, size = (
        F.size(column).cast("long")
        for column in (F.array_intersect("shingles", "centre"), "centre", "shingles")
    )
    numerator, denominator = threshold.as_integer_ratio()
    is_near_centre = (numerator + denominator) * (
        2 * intersection_size - centre_size
    ) >= 2 * numerator * size
    counted_earlier = F.col("met_in").isNotNull()
    in_core = F.when(
        counted_earlier, F.array_contains("earlier", F.col("met_in"))
    ).otherwise((F.size("earlier") == 0) & is_near_centre)
    flagged = members.join(centres, "region").withColumns(
        {"in_core": in_core, "counted_earlier": counted_earlier}
    )
    non_core_weight = F.when(F.col("in_core"), 0).otherwise(F.col("weight"))
    totals = flagged.groupBy("region").agg(
        F.min(F.when(F.col("in_core"), F.col("id"))).alias("leader"),
        F.sum(F.when(F.col("in_core"), F.col("copies"))).alias("core_copies"),
        F.sum(non_core_weight).alias("rim_load"),
        F.sum(non_core_weight * F.col("is_resident").cast("int")).alias(
            "rim_resident_load"
        ),
    )
    return flagged.join(workspace.keep(totals), "region")


def _majority_elements(sets: Column) -> Column:
    """Return the sorted elements that appear in more than half of the sets."""
    half = F.shiftright(F.size(sets), 1)

    def filter_majority(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values, lambda value, i: F.get(sorted_values, i + half) == value
        )

    return F.array_distinct(let(F.sort_array(F.flatten(sets)), filter_majority))


def _links_within_cores(members: DataFrame) -> DataFrame:
    link_count = (F.col("core_copies") - F.col("copies")).alias("links")
    core_primaries = members.filter(
        F.col("is_resident") & F.col("in_core") & ~F.col("counted_earlier")
    )
    return core_primaries.select("id", "leader", link_count).filter(F.col("links") > 0)


def _split_non_core_comparisons(members: DataFrame) -> DataFrame:
    """Split each region into two joins: non-core against all members, and core against non-core."""
    is_non_core = ~F.col("in_core")
    is_non_core_query = F.col("rim_asks")
    core_primary_load = F.col("resident_load") - F.col("rim_resident_load")
    subregions = members.withColumn(
        "rim_asks", F.explode(F.lit([True, False]))
    ).withColumns(
        {
            "region": F.concat_ws(
                "/", "region", F.when(is_non_core_query, "rim").otherwise("core")
            ),
            "is_resident": F.col("is_resident") & (is_non_core == is_non_core_query),
            "answers": is_non_core_query | is_non_core,
            "resident_load": F.when(~is_non_core_query, core_primary_load).otherwise(
                F.col("rim_resident_load")
            ),
            "load": F.when(is_non_core_query, F.col("load")).otherwise(
                F.col("rim_load")
            ),
        }
    )
    return subregions.filter(F.least("resident_load", "load") > 0)


def _join_tiles(members: DataFrame, threshold: Fraction, capacity: int) -> DataFrame:
    """Compare primary members with candidates (`answers`) in tiles of about `capacity` per side.

    Most regions fit in a single tile.
    """
    num_rows = F.ceil(F.col("resident_load") / capacity)
    num_columns = F.ceil(F.col("load") / capacity)
    row_bucket = F.pmod(F.xxhash64("id"), num_rows)
    column_bucket = F.pmod(F.xxhash64("id"), num_columns)

    def make_tile_key(row: Column, column: Column) -> Column:
        return F.struct(row.alias("row"), column.alias("column"))

    candidate_tiles = F.transform(
        F.sequence(F.lit(0), num_rows - 1),
        lambda row: make_tile_key(row, column_bucket),
    )
    query_tiles = F.transform(
        F.sequence(F.lit(0), num_columns - 1),
        lambda column: make_tile_key(row_bucket, column),
    )
    tiles = F.array_union(
        F.when(F.col("answers"), candidate_tiles).otherwise(F.array()),
        F.when(F.col("is_resident"), query_tiles).otherwise(F.array()),
    )
    tiled = members.select("*", F.inline(tiles)).select(
        *_TILE,
        "id",
        "shingles",
        "copies",
        "earlier",
        (F.col("is_resident") & (F.col("row") == row_bucket)).alias("asks"),
        (F.col("answers") & (F.col("column") == column_bucket)).alias("answers"),
    )

    def compare(table: pa.Table) -> pa.Table:
        return _compare_tile(table, threshold)

    id_type = members.schema["id"].dataType.simpleString()
    # Without this repartition, Spark would reuse the region partitioning and run all of a region's
    # tiles in one task.
    grouped = tiled.repartition(*_TILE).groupBy(*_TILE)
    return grouped.applyInArrow(compare, f"id {id_type}, leader {id_type}, links long")


def _compare_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    tile = tile.sort_by("id")
    query_rows, candidate_rows = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("asks", "answers")
    )
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    intersection_sizes = _intersection_sizes(
        tile["shingles"], query_rows, candidate_rows
    )
    union_sizes = sizes[query_rows, None] + sizes[candidate_rows] - intersection_sizes
    is_match = (
        threshold.denominator * intersection_sizes >= threshold.numerator * union_sizes
    )
    is_match &= (query_rows[:, None] != candidate_rows) & (
        _intersection_sizes(tile["earlier"], query_rows, candidate_rows) == 0
    )
    link_counts = np.zeros(len(tile), np.int64)
    link_counts[query_rows] = is_match @ tile["copies"].to_numpy()[candidate_rows]
    left, right = np.nonzero(is_match)
    component_roots = _label_components(
        len(tile), query_rows[left], candidate_rows[right]
    )
    summary = pa.table(
        {
            "id": tile["id"],
            "leader": tile["id"].take(component_roots),
            "links": link_counts,
        }
    )
    return summary.filter((link_counts > 0) | (component_roots != np.arange(len(tile))))


def _intersection_sizes(
    sets: pa.ChunkedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes between different rows using incidence matrix products."""
    rows = pc.list_parent_indices(sets).to_numpy()
    codes = (
        pc.list_flatten(sets).combine_chunks().dictionary_encode().indices.to_numpy()
    )
    is_shared = np.bincount(codes) > 1
    rows = rows[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    overlaps = np.zeros((len(left), len(right)), np.int64)
    num_columns = int(is_shared.sum())
    for start in range(0, num_columns, _MATRIX_COLUMNS):
        incidence = np.zeros(
            (len(sets), min(_MATRIX_COLUMNS, num_columns - start)), np.float32
        )
        in_block = (columns >= start) & (columns < start + _MATRIX_COLUMNS)
        incidence[rows[in_block], columns[in_block] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps


def _label_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    labels = np.arange(size)
    while (labels[left] != labels[right]).any():
        min_labels = np.minimum(labels[left], labels[right])
        np.minimum.at(labels, left, min_labels)
        np.minimum.at(labels, right, min_labels)
        labels = labels[labels]
    return labels
