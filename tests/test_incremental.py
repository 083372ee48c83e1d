"""Tests for incremental inserts, updates, surrogate keys and SCD Type 2 versioning."""

import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from hayloft.operators.incremental import (
    MAX_BROADCAST_KEYS,
    assign_keys,
    insert_if_absent,
    prefilter_by_batch_keys,
    filter_new_keys,
    filter_new_keys_by_day,
    update_from,
)
from hayloft.operators.scd2 import (
    scd2_changes,
    scd2_history,
    scd2_merge,
    join_version_as_of,
)
from hayloft.plans.replays import assign_surrogate_keys
from tests.comparison import get_physical_plan, to_tuples
from tests.rows import make_df, collect_sorted

MEMBERS_SCHEMA = "code string, name string, health string"
VERSIONS_SCHEMA = (
    f"{MEMBERS_SCHEMA}, version int, valid_from date, valid_to date, is_current boolean"
)


def march(day: int) -> date:
    return date(2024, 3, day)


def run_scd2_merges(spark, *runs: tuple[date, list]) -> list[tuple]:
    versions = []
    for run_date, members in runs:
        target = make_df(spark, VERSIONS_SCHEMA, versions)
        source = make_df(spark, MEMBERS_SCHEMA, members)
        versions = collect_sorted(
            scd2_merge(target, source, "code", ["health"], run_date)
        )
    return versions


def test_insert_if_absent_keeps_first_row_per_new_key(spark):
    target = make_df(spark, "code string", [("a",)])
    batch = make_df(
        spark, "code string, position int", [("b", 3), ("a", 1), ("b", 2), ("B", 4)]
    )
    new_rows = insert_if_absent(target, batch.repartition(3), "code", ["position"])
    assert collect_sorted(new_rows) == [("B", 4), ("b", 2)]


def test_filter_new_keys_by_day_finds_replaced_late_and_undated_rows(spark):
    schema = "code string, day date"
    loaded = [("a", march(1)), ("b", march(2)), ("c", None)]
    replaced = ("x", march(3))
    late = ("y", march(2))
    undated = ("z", None)
    target = make_df(spark, schema, [*loaded, ("gone", march(3))])
    source = make_df(spark, schema, [*loaded, replaced, late, undated])
    assert collect_sorted(filter_new_keys_by_day(source, target, "code", "day")) == [
        replaced,
        late,
        undated,
    ]


@pytest.mark.parametrize("batch_size", [3, MAX_BROADCAST_KEYS + 1])
def test_batch_keys_are_broadcast_only_within_size_limit(spark, configure, batch_size):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    batch = make_df(spark, "id bigint", [(5,), (500,), (None,)])
    target = prefilter_by_batch_keys(spark.range(100), batch, "id", batch_size)

    assert ("Broadcast" in get_physical_plan(target)) == (
        batch_size <= MAX_BROADCAST_KEYS
    )
    assert collect_sorted(filter_new_keys(batch, target, ["id"])) == [(None,), (500,)]


def test_update_from_changes_only_matching_rows_and_reads_old_values(spark):
    target = make_df(
        spark, "code string, a int, b int", [("x", 1, 2), ("y", 9, 2), ("z", 1, 2)]
    )
    source = make_df(spark, "code string, a int", [("x", 5), ("y", 5), ("w", 5)])
    assignments = {"a": F.col("source.a"), "b": F.col("a")}
    updated = update_from(
        target, source, "code", F.col("a") < F.col("source.a"), assignments
    )
    assert collect_sorted(updated) == [("x", 5, 1), ("y", 9, 2), ("z", 1, 2)]


def test_assign_keys_fills_only_missing_keys_without_shuffle(spark):
    df = spark.range(1, 1001, numPartitions=7).withColumn(
        "key", F.expr("if(id <= 10, id, null)")
    )
    keyed_df = assign_keys(df, "key", after=10)
    keys = dict(to_tuples(keyed_df))

    assert "Exchange" not in get_physical_plan(keyed_df)
    assert len(set(keys.values())) == 1000
    assert all(
        key == row_id if row_id <= 10 else key > 10 for row_id, key in keys.items()
    )


def test_second_batch_preserves_existing_surrogate_keys_and_assigns_higher_ones(
    spark, sample_dir
):
    rows = assign_surrogate_keys(spark, sample_dir).collect()
    first_batch = [row for row in rows if row.first_batch == 1]
    second_batch = [row for row in rows if row.first_batch == 2]

    assert all(row.key_after_first == row.sales_key for row in first_batch)
    assert all(row.key_after_first is None for row in second_batch)
    assert max(row.sales_key for row in first_batch) < min(
        row.sales_key for row in second_batch
    )


def test_scd2_merge_versions_only_tracked_column_changes(spark):
    before = [
        ("changed", "old", "well"),
        ("renamed", "old", "well"),
        ("gone", "old", "well"),
    ]
    after = [
        ("changed", "new", "ill"),
        ("renamed", "new", "well"),
        ("joined", "new", "well"),
    ]
    assert run_scd2_merges(
        spark, (march(1), before), (march(10), after), (march(11), after)
    ) == [
        ("changed", "new", "ill", 2, march(10), None, True),
        ("changed", "old", "well", 1, march(1), march(9), False),
        ("gone", "old", "well", 1, march(1), None, True),
        ("joined", "new", "well", 1, march(10), None, True),
        ("renamed", "old", "well", 1, march(1), None, True),
    ]


def test_scd2_changes_returns_rows_without_matching_current_version(spark):
    versions = [
        ("relapsed", "a", "ill", 1, march(1), march(1), False),
        ("relapsed", "a", "well", 2, march(2), None, True),
        ("renamed", "a", None, 1, march(1), None, True),
    ]
    members = [
        ("joined", "a", "well"),
        ("relapsed", "a", "ill"),
        ("renamed", "b", None),
    ]
    target = make_df(spark, VERSIONS_SCHEMA, versions)
    source = make_df(spark, MEMBERS_SCHEMA, members)
    assert (
        collect_sorted(scd2_changes(target, source, "code", ["health"])) == members[:2]
    )


def test_version_superseded_on_same_day_has_empty_validity_range(spark):
    versions = run_scd2_merges(
        spark, (march(1), [("g", "a", "well")]), (march(1), [("g", "b", None)])
    )
    assert versions[0] == ("g", "a", "well", 1, march(1), date(2024, 2, 29), False)

    events = make_df(
        spark, "code string, day date", [("g", date(2024, 2, 29)), ("g", march(1))]
    )
    joined = join_version_as_of(
        events, make_df(spark, VERSIONS_SCHEMA, versions), "code", "day"
    )
    assert collect_sorted(joined, "day", "version") == [
        (date(2024, 2, 29), None),
        (march(1), 2),
    ]


def test_scd2_history_matches_sequential_merges(spark):
    rng = random.Random(2)
    snapshots = {
        datetime(2024, 3, day, hour): [
            (f"g{n}", rng.choice("ab"), rng.choice(["well", "ill", None]))
            for n in rng.sample(range(30), 22)
        ]
        for day, hour in ((1, 9), (4, 9), (4, 18), (5, 9), (20, 9))
    }
    rows = [
        (*member, taken_at)
        for taken_at, members in snapshots.items()
        for member in members
    ]
    df = make_df(spark, f"{MEMBERS_SCHEMA}, taken_at timestamp_ntz", rows + rows[::7])

    history = scd2_history(df, "code", ["health"], "taken_at").drop("taken_at")
    assert collect_sorted(history) == run_scd2_merges(
        spark, *[(t.date(), m) for t, m in snapshots.items()]
    )
