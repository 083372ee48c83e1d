"""Tests that approximate aggregates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from hayloft.analytics import queries
from hayloft.analytics.sketches import (
    QUANTILES,
    frequent_products,
    order_value_quantiles,
)
from hayloft.model.sql import TRANSACTIONS
from tests.comparison import run_sql, to_tuples
from tests.rows import collect_sorted, make_shop_tables


@pytest.fixture(params=["large", "awkward", "empty"])
def dataset(request, data_root) -> str:
    if request.param == "large":
        return str(data_root / "sf0.1")
    return request.getfixturevalue(f"{request.param}_dir")


def test_active_customer_estimates_are_within_five_percent(spark, dataset):
    expected = run_sql(
        dataset,
        f"""WITH {TRANSACTIONS}, days (customer_code, day) AS (
            SELECT customer_code, order_date FROM order_header WHERE status <> 'cancelled'
            UNION ALL SELECT customer_code, rental_date FROM rented)
        SELECT year(day), month(day), count(*) AS n, count(DISTINCT customer_code)
        FROM days GROUP BY ROLLUP (1, 2) HAVING n > 0""",
    )
    estimates = {
        row[:3]: row[3]
        for row in to_tuples(queries.approx_active_customers(spark, dataset))
    }

    assert len(estimates) == expected.num_rows
    for *period_and_count, customer_count in to_tuples(expected):
        assert estimates[tuple(period_and_count)] == pytest.approx(
            customer_count, rel=0.05, abs=2
        )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, dataset):
    expected = run_sql(
        dataset,
        f"""WITH {TRANSACTIONS}
        SELECT year(order_date), payment_method, list(value ORDER BY value)
        FROM (SELECT order_code, order_date, payment_method, sum(amount) AS value
              FROM sold GROUP BY ALL)
        GROUP BY ALL""",
    )
    values_by_group = {
        (year, method): values for year, method, values in to_tuples(expected)
    }
    rows = to_tuples(queries.approx_order_value_quantiles(spark, dataset))

    assert len(rows) == len(values_by_group)
    for year, method, order_count, *estimates in rows:
        values, rank_tolerance = values_by_group[year, method], 0.002 * order_count + 1
        assert order_count == len(values)
        assert estimates == sorted(estimates)
        for probability, estimate in zip(QUANTILES.values(), estimates):
            assert estimate in values
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank - rank_tolerance
                <= probability * order_count
                <= max_rank + rank_tolerance
            )


def assert_frequent(estimates: list[tuple], exact_counts: dict) -> None:
    total = sum(exact_counts.values())
    assert {code for code, count in exact_counts.items() if count >= 0.005 * total} <= {
        row[0] for row in estimates
    }
    for code, estimate, total_lines in estimates:
        assert total_lines == total
        assert exact_counts[code] >= 0.004 * total
        assert abs(estimate - exact_counts[code]) <= 0.001 * total


def test_frequent_products_are_complete_and_within_error_bounds(spark, dataset):
    exact_counts_sql = "SELECT product_code, count(*) FROM order_line WHERE product_code NOT NULL GROUP BY 1"
    estimates = to_tuples(queries.approx_frequent_products(spark, dataset))
    assert_frequent(estimates, dict(to_tuples(run_sql(dataset, exact_counts_sql))))


def test_finds_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    code_expr = "case when id % 200 = 0 then 'just in' when id % 260 = 1 then 'out' else string(id) end"
    lines_df = spark.range(600_000, numPartitions=5).selectExpr(
        f"{code_expr} as product_code"
    )
    exact_counts = dict(to_tuples(lines_df.groupBy("product_code").count()))
    assert_frequent(to_tuples(frequent_products(lines_df)), exact_counts)


def test_quantiles_preserve_decimal_precision_for_large_values(spark):
    tables = make_shop_tables(
        spark,
        order_line=[{"quantity": 2**31 - 1, "unit_price": Decimal("99999999.99")}],
    )
    quantiles_df = order_value_quantiles(tables["order_header"], tables["order_line"])
    assert collect_sorted(quantiles_df, *QUANTILES) == [
        (Decimal("214748364678525163.53"),) * 3
    ]
