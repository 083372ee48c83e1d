"""Test that sharding is balanced and deterministic, and reassigns rows only from full home shards."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hayloft.llm import queries
from hayloft.llm.sharding import Arc, plan_placements, with_shards, write_shards
from tests.comparison import get_physical_plan
from tests.llm.texts import collect_by_id, make_documents


def assert_balanced(assignments: list[tuple[int, int]], num_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(assignments) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_overflow_moves_to_next_shard_on_ring_with_capacity():
    arcs = [Arc(0, 0, shard) for shard in (0, 1, 2, 3)]
    placements = plan_placements(arcs, {1: 1, 2: 7, 3: 3}, [3, 3, 3, 3])
    actual = [
        (
            placement.arc,
            placement.stop - placement.start,
            placement.shard,
            placement.first_slot,
        )
        for placement in placements
    ]
    assert actual == [
        (1, 1, 1, 0),
        (2, 3, 2, 0),
        (3, 3, 3, 0),
        (2, 3, 0, 0),
        (2, 1, 1, 1),
    ]


def test_only_overflow_rows_are_reassigned_regardless_of_partitioning(spark):
    df = spark.range(1003).toDF("doc_id")
    assignments = collect_by_id(with_shards(df, 7), "shard", "slot", "home_shard")
    shard_counts = Counter(row[0] for row in assignments)
    home_shard_counts = Counter(row[2] for row in assignments)

    assert_balanced([row[:2] for row in assignments], 7)
    assert (
        sum(shard != home_shard for shard, _, home_shard in assignments)
        == (home_shard_counts - shard_counts).total()
    )
    assert (
        collect_by_id(with_shards(df.repartition(5), 7), "shard", "slot", "home_shard")
        == assignments
    )


def test_adding_shard_reassigns_few_rows(spark):
    df = spark.range(5000).toDF("doc_id")
    sharded_dfs = (with_shards(df, num_shards, slack=0.1) for num_shards in (10, 11))
    before, after = (
        collect_by_id(sharded_df, "shard", "home_shard") for sharded_df in sharded_dfs
    )

    assert all(new[1] in (old[1], 10) for old, new in zip(before, after))
    assert sum(old[0] != new[0] for old, new in zip(before, after)) < 5000 * 1.5 / 11
    assert max(Counter(shard for shard, _ in after).values()) <= 501


def test_shards_are_balanced_with_skewed_null_and_duplicate_keys(spark):
    doc_ids = [1] * 40 + [None] * 10 + list(range(2, 12))
    docs_df = make_documents(
        spark, [None] * 60, doc_id=doc_ids, SHARD=["clash"] * 60, arc=["kept"] * 60
    )
    sharded_df = with_shards(docs_df, 8)

    assert sharded_df.columns == [
        "doc_id",
        "text",
        "arc",
        "shard",
        "slot",
        "home_shard",
    ]
    assert_balanced(sharded_df.select("shard", "slot").collect(), 8)


@pytest.mark.parametrize("size", [0, 3])
def test_assigns_distinct_shards_when_fewer_rows_than_shards(spark, size):
    assignments = collect_by_id(
        with_shards(spark.range(size).toDF("doc_id"), 24), "shard", "slot"
    )
    assert len(assignments) == size
    assert_balanced(assignments, 24)


def test_output_is_partitioned_by_shard(spark, tmp_path):
    write_shards(
        with_shards(spark.range(30).toDF("doc_id"), 3), str(tmp_path / "shards")
    )
    shard_df = spark.read.parquet(str(tmp_path / "shards" / "shard=2"))
    assert sorted(row["slot"] for row in shard_df.collect()) == list(range(10))


def test_manifest_lists_all_documents_without_python_udf(
    spark, sample_dir, sample_docs
):
    manifest_df = queries.shard_manifest(spark, sample_dir)
    expected_df = sample_docs.withColumn("size", F.octet_length("text") + 8)

    assert_balanced(collect_by_id(manifest_df, "shard", "slot"), 24)
    assert collect_by_id(manifest_df, "size") == collect_by_id(expected_df, "size")
    assert "Python" not in get_physical_plan(
        manifest_df
    ) and "ExistingRDD" not in get_physical_plan(manifest_df)
