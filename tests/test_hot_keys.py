"""Operators produce exact results and run to completion on heavily skewed keys."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from hayloft.operators import skew
from hayloft.operators.baskets import frequent_pairs
from hayloft.operators.intervals import count_overlaps
from hayloft.operators.ranking import rank_by_counts
from hayloft.operators.scd2 import scd2_history, join_version_as_of
from hayloft.operators.skew import (
    optional_lookup,
    sparse_lookup,
    salted_anti_join,
    with_group_size,
)
from hayloft.plans.facts import build_rental_facts, build_sales_facts
from hayloft.reports.dimensional import customer_lifetime_value
from tests.comparison import get_physical_plan, to_tuples
from tests.events import recorded
from tests.rows import DAY, make_df, collect_sorted, make_shop_tables

NO_SKEW_JOIN_SETTINGS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def generated(spark, count: int, **columns: str):
    return spark.range(count, numPartitions=8).select(
        *[F.expr(expression).alias(name) for name, expression in columns.items()]
    )


def test_group_sizes_are_exact_across_salts(spark):
    df = generated(spark, 3000, id="id", code="if(id % 3 = 0, -1, id)")
    result = with_group_size(df, ["code"], "size", spread_by="id")
    assert collect_sorted(result, "id", "size") == [
        (n, 1 if n % 3 else 1000) for n in range(3000)
    ]


def test_lookups_preserve_null_key_rows_without_matching_them(spark):
    df = make_df(spark, "id string, code string", [("a", None), ("b", "a"), ("c", "z")])
    dimension = make_df(spark, "code string, key int", [("a", 1), (None, 2)])
    expected = [("a", None, None), ("b", "a", 1), ("c", "z", None)]

    assert (
        collect_sorted(sparse_lookup(df, dimension, "code"), "id", "code", "key")
        == expected
    )
    assert (
        collect_sorted(
            optional_lookup(df, dimension, "code", "id"), "id", "code", "key"
        )
        == expected
    )


def test_salted_anti_join_distributes_unmatched_hot_key_across_partitions(
    spark, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    df = generated(spark, 3000, id="id", code="if(id % 3 = 0, -1, id)")
    orphans = salted_anti_join(
        df, generated(spark, 3000, code="id"), ["code"], spread_by="id"
    )
    partition_sizes = Counter(to_tuples(orphans.select(F.spark_partition_id())))

    assert collect_sorted(orphans, "id") == [(n,) for n in range(0, 3000, 3)]
    assert max(partition_sizes.values()) < partition_sizes.total() / 3


def test_ranks_are_consecutive_and_ordered_by_descending_counts(spark):
    df = generated(
        spark, 900, id="id", chart="if(id < 800, 0, id % 7)", n="id % 5", m="id % 2"
    )
    rankings = defaultdict(list)
    ranked = rank_by_counts(df, "chart", ["n", "m"], "id", "rank")
    for group, rank, *counts in collect_sorted(ranked, "chart", "rank", "n", "m"):
        rankings[group].append((rank, counts))

    assert sum(map(len, rankings.values())) == 900
    for entries in rankings.values():
        ranks, counts = map(list, zip(*entries))
        assert ranks == list(range(1, len(entries) + 1))
        assert counts == sorted(counts, reverse=True)


@pytest.mark.parametrize(
    ("min_support", "block_size"), [(1, 4), (3, 4), (3, 1), (4, 100)]
)
def test_frequent_pairs_match_brute_force_counts(spark, min_support, block_size):
    rng = random.Random(9)
    baskets = [
        rng.choices(range(40), k=rng.choice([1, 2, 3, 4, 9, 30])) for _ in range(40)
    ]
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(set(items)), 2)
    )
    entries = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]

    pairs = frequent_pairs(
        make_df(spark, "b int, i int", entries), "b", "i", min_support, block_size
    )
    assert collect_sorted(pairs, "item_a", "item_b", "together") == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_support
    )


def test_frequent_pairs_handles_large_baskets_without_enumerating_all_pairs(spark):
    item_count = 100_000
    large_baskets = generated(
        spark, 2 * item_count, basket="-1 - id % 2", item="id div 2"
    )
    small_baskets = generated(spark, item_count, basket="id div 2", item="id")
    pairs = frequent_pairs(
        large_baskets.union(small_baskets), "basket", "item", min_support=3
    )
    assert to_tuples(pairs.groupBy("together").count()) == [(3, item_count // 2)]


def test_count_overlaps_handles_hot_key_without_pairwise_join(spark):
    first_day = f"date '{DAY}' + cast(id % 3 as int)"
    intervals = generated(
        spark, 300_000, goat="1", first=first_day, last=f"{first_day} + 1"
    )
    overlap_counts = count_overlaps(intervals, "goat", "first", "last", "clashes")
    assert collect_sorted(overlap_counts.select("first", "clashes").distinct()) == [
        (DAY, 199_999),
        (DAY + timedelta(1), 299_999),
        (DAY + timedelta(2), 199_999),
    ]


def test_scd2_history_distributes_hot_key_across_partitions(spark, configure):
    configure(
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"}
    )
    snapshots = generated(
        spark,
        60_000,
        code="if(id % 3 = 0, id % 500, -1)",
        taken_at="timestamp_ntz '2024-03-31 01:00' + make_dt_interval(0, 0, int(id))",
        well="id between 10000 and 30000 or hash(id) > 0",
    )
    history = scd2_history(snapshots, "code", ["well"], "taken_at")
    partition_sizes = Counter(
        to_tuples(history.filter("code = -1").select(F.spark_partition_id()))
    )
    expected = []
    for _, rows in groupby(collect_sorted(snapshots), key=lambda row: row[0]):
        change_rows = [next(run) for _, run in groupby(rows, key=lambda row: row[2])]
        end_dates = [*(row[1].date() - timedelta(1) for row in change_rows[1:]), None]
        for version, (row, valid_to) in enumerate(zip(change_rows, end_dates), start=1):
            expected.append((*row, version, row[1].date(), valid_to, valid_to is None))

    assert collect_sorted(history) == expected
    assert max(partition_sizes.values()) < partition_sizes.total() / 3


def test_lifetime_value_computes_fan_out_totals_without_joining_fact_rows(spark):
    count = 200_000
    customers = make_df(
        spark,
        "customer_key int, customer_code string, first_name string, last_name string, "
        "city string, registration_date date",
        [(1, "C1", "Shop", "Counter", None, date(2020, 1, 1))],
    )
    line_exprs = {
        "order_code": "id",
        "order_status": "'new'",
        "quantity": "1",
        "unit_price": "2",
    }
    sales = generated(spark, count, customer_key="1", **line_exprs)
    rentals = generated(
        spark, count, customer_key="1", rental_status="'booked'", rental_price="3"
    )
    ltv = customer_lifetime_value(customers, sales, rentals)
    assert collect_sorted(ltv, "sales_ltv", "rental_ltv") == [
        (2 * count**2, 3 * count**2)
    ]


@pytest.fixture
def large_joins(configure):
    """Disable auto-broadcast and lower AQE thresholds so small tables trigger skew joins."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "40k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "40k",
        }
    )


def skewed_key_expr(salt: int) -> str:
    return f"string(if(pmod(hash(id, {salt}), 3) = 0, 0, id))"


def test_aqe_splits_skewed_customer_and_goat_partitions_in_rental_joins(
    spark, large_joins
):
    count = 150_000
    code = "string(id)"
    day = f"date '{DAY}'"
    dates = {"rental_date": f"date_add({day}, int(id div 1000000))", "return_date": day}
    rentals = generated(
        spark,
        count,
        id="id",
        customer_code=skewed_key_expr(1),
        goat_code=skewed_key_expr(2),
        **dates,
    )
    validity = {"is_current": "true", "valid_from": day, "valid_to": "date(null)"}
    goats = generated(spark, count, goat_code=code, goat_key="id", **validity)
    customers = generated(spark, count, customer_code=code, customer_key="id")
    facts = build_rental_facts(
        rentals.withColumn("status", F.lit("booked")), customers, goats
    )
    as_of_df = join_version_as_of(rentals, goats, "goat_code", "rental_date")

    assert facts.toArrow().num_rows == as_of_df.toArrow().num_rows == count
    assert [get_physical_plan(df).count("skew=true") for df in (facts, as_of_df)] == [
        2,
        1,
    ]


def test_aqe_splits_skewed_partitions_in_every_sales_fact_join(spark, large_joins):
    count, code = 150_000, "string(id)"
    lines = generated(
        spark,
        count,
        order_line_code=code,
        order_code=skewed_key_expr(1),
        goat_code=f"if(id % 3 = 0, {skewed_key_expr(2)}, null)",
        product_code=f"if(id % 3 > 0, {skewed_key_expr(3)}, null)",
        quantity="1",
        unit_price="1.0",
    )
    headers = generated(
        spark,
        count,
        order_code=code,
        customer_code=skewed_key_expr(4),
        order_date=f"date '{DAY}'",
        status="'new'",
        payment_method="'card'",
    )
    facts = build_sales_facts(
        lines,
        headers,
        generated(spark, count, customer_code=code, customer_key="id"),
        generated(spark, count, product_code=code, product_key="id"),
        generated(spark, count, goat_code=code, goat_key="id", is_current="true"),
    )

    assert facts.toArrow().num_rows == count
    assert get_physical_plan(facts).count("skew=true") == 4


@pytest.fixture(params=["broadcast", "salted"])
def large_lookups(request, configure, monkeypatch):
    """Force the large-table lookup strategies on small tables, with AQE skew joins disabled."""
    monkeypatch.setattr(skew, "FEW_ROWS", 0)
    if request.param == "salted":
        monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    configure(NO_SKEW_JOIN_SETTINGS)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_balanced_lookup_distributes_hot_keys_and_matches_plain_join(
    spark, large_lookups, how
):
    df = generated(
        spark, 3000, id="id", code=f"if(id % 4 = 0, null, {skewed_key_expr(1)})"
    )
    dimension = generated(spark, 2100, code="nullif(string(id % 2000), '7')", key="id")
    joined = skew.balanced_lookup(df, dimension, "code", "id", how)
    partition_sizes = Counter(to_tuples(joined.select(F.spark_partition_id())))

    assert collect_sorted(joined) == collect_sorted(df.join(dimension, "code", how))
    assert max(partition_sizes.values()) < partition_sizes.total() / 5


def test_hot_product_lookup_does_not_shuffle_order_lines(spark, configure):
    configure(NO_SKEW_JOIN_SETTINGS)
    count, tables = 600_000, make_shop_tables(spark)
    codes = generated(
        spark, count, order_line_code="string(id)", order_code="string(id % 5000)"
    )
    line_defaults = tables["order_line"].drop(*codes.columns)
    facts = build_sales_facts(
        codes.crossJoin(F.broadcast(line_defaults)),
        tables["order_header"].replace("O1", "1"),
        make_df(spark, "customer_code string, customer_key long", [("C1", 1)]),
        make_df(spark, "product_code string, product_key long", [("P1", 2)]),
        None,
    )
    with recorded(spark) as metrics:
        assert collect_sorted(facts, "customer_key", "product_key") == [(1, 2)] * (
            count // 5000
        )
    assert metrics.rows_shuffled < 1.1 * count
