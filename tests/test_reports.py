"""Tests for report edge cases, using datasets small enough to verify by hand."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from hayloft.analytics.herd import allocate_supplies_by_breed
from hayloft.analytics.revenue import status_drift
from hayloft.plans.store import Store
from hayloft.plans.warehouse import WarehouseRefresh
from hayloft.quality.warehouse import reconcile_revenue
from hayloft.reports import dimensional, operational, queries
from hayloft.sources.dataset import SCHEMAS
from tests.comparison import get_physical_plan
from tests.rows import DAY, make_df, make_goat_line, collect_sorted, make_shop_tables

TWO_RENTALS = [{"rental_price": Decimal(5)}, {"rental_price": Decimal(7)}]


@pytest.fixture
def refreshed(spark):
    """Provide a function that refreshes the test's warehouse and returns the named tables."""
    warehouse = Store(spark).warehouse

    def refresh(source, *table_names: str):
        WarehouseRefresh(warehouse, source, DAY).run(table_names)
        return warehouse.read(*table_names)

    return refresh


def test_customer_spend_excludes_orders_without_lines(spark):
    tables = make_shop_tables(spark, order_line=[], rental=[{"status": "cancelled"}])
    table_names = ("shop_customer", "order_header", "order_line", "rental")
    spend_df = operational.customer_spend(*map(tables.get, table_names))
    assert collect_sorted(spend_df) == [
        ("C1", "Ina Moss", "c1@x.example", 0, 0, 0, 0, 0)
    ]


def test_utilisation_metrics_are_null_when_all_rentals_are_cancelled(spark):
    tables = make_shop_tables(spark, rental=[{"status": "cancelled"}])
    utilisation_df = operational.rental_utilisation(
        tables["goat"], tables["breed"], tables["rental"]
    )
    assert collect_sorted(utilisation_df) == [
        ("G1", "Nettle", "Fell", 0, None, None, None)
    ]


def test_rental_revenue_is_attributed_to_start_month(spark):
    tables = make_shop_tables(spark, rental=[{"rental_date": date(2024, 1, 28)}])
    table_names = ("order_header", "order_line", "rental")
    revenue_df = operational.monthly_revenue(*map(tables.get, table_names))
    assert collect_sorted(revenue_df) == [
        ("2024-01", 0, 0, 5, 5),
        ("2024-03", 0, 10, 0, 10),
    ]


def test_root_category_is_its_own_parent_only_in_operational_report(spark, refreshed):
    tables = make_shop_tables(spark)
    table_names = ("order_header", "order_line", "product", "product_category")
    star_tables = refreshed(
        tables, "fact_sales", "dim_date", "dim_product", "dim_product_category"
    )

    assert collect_sorted(
        operational.category_sales(*map(tables.get, table_names))
    ) == [("Fodder", "Fodder", 1, 1, 10)]
    assert collect_sorted(dimensional.category_revenue_share(*star_tables)) == [
        (2024, 1, None, "Fodder", 10, 100)
    ]


def test_join_fan_out_inflates_lifetime_value_unless_corrected(spark, refreshed):
    lines = [{"unit_price": Decimal(price)} for price in (10, 20, 30)]
    star_tables = refreshed(
        make_shop_tables(spark, order_line=lines, rental=TWO_RENTALS),
        *queries.CUSTOMER_STAR,
    )

    def collect_lifetime_values(corrected: bool) -> list:
        report_df = dimensional.customer_lifetime_value(
            *star_tables, corrected=corrected
        )
        return collect_sorted(
            report_df, "total_orders", "sales_ltv", "rental_ltv", "lifetime_value"
        )

    assert collect_lifetime_values(corrected=False) == [(1, 120, 36, 156)]
    assert collect_lifetime_values(corrected=True) == [(1, 60, 12, 72)]


def test_breed_revenue_includes_cancelled_sales_and_omits_expired_versions_unless_corrected(
    spark, refreshed
):
    transactions = {
        "order_header": [{"status": "cancelled"}],
        "order_line": [make_goat_line(unit_price=Decimal(100))],
        "rental": TWO_RENTALS,
    }

    def compute_revenues(source) -> list:
        star_tables = refreshed(source, *queries.BREED_STAR)
        reports = [
            dimensional.breed_performance(*star_tables, corrected=corrected)
            for corrected in (False, True)
        ]
        return [
            collect_sorted(report_df, "sales_revenue", "rental_revenue")[0]
            for report_df in reports
        ]

    assert compute_revenues(make_shop_tables(spark, **transactions)) == [
        (200, 12),
        (0, 12),
    ]
    assert compute_revenues(
        make_shop_tables(spark, goat=[{"available": False}], **transactions)
    ) == [(0, 0), (0, 12)]


def test_monthly_revenue_uses_predicate_pushdown_and_column_pruning(
    spark, configure, sample_dir
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(queries.monthly_revenue(spark, sample_dir))

    assert plan.count("Not(EqualTo(status,cancelled))") == 2
    assert "ReadSchema: struct<order_code:string,order_date:date,status:string>" in plan
    assert "order_line_code" not in plan


def test_rollup_seasonality_and_reconciliation_match_expected_values(
    spark, configure, refreshed
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tables = make_shop_tables(
        spark,
        order_header=[
            {},
            {"order_date": date(2024, 4, 1)},
            {"order_date": date(2020, 1, 1)},
        ],
        order_line=[
            {},
            make_goat_line(quantity=2),
            {"order_code": "O2"},
            {"order_code": "O3"},
        ],
        rental=[
            *TWO_RENTALS,
            {"return_date": date(2024, 4, 2)},
            {"status": "cancelled"},
        ],
    )
    sales_df, rentals_df, dates_df = refreshed(
        tables, "fact_sales", "fact_rental", "dim_date"
    )
    rollup_df = dimensional.sales_rollup(sales_df, dates_df)
    sources = map(tables.get, ("order_header", "order_line", "rental"))
    reconciliation_df = reconcile_revenue(
        operational.monthly_revenue(*sources),
        dimensional.monthly_fact_revenue(sales_df, rentals_df, dates_df),
    )

    assert "Broadcast" not in get_physical_plan(rollup_df)
    assert collect_sorted(rollup_df) == [
        (None, None, None, 3, 4, 40, Decimal("13.33")),
        (2024, None, None, 3, 4, 40, Decimal("13.33")),
        (2024, 1, None, 2, 3, 30, 15),
        (2024, 1, "goat", 1, 2, 20, 20),
        (2024, 1, "product", 1, 1, 10, 10),
        (2024, 2, None, 1, 1, 10, 10),
        (2024, 2, "product", 1, 1, 10, 10),
    ]
    assert collect_sorted(dimensional.rental_seasonality(rentals_df, dates_df)) == [
        (2024, "March    ", 3, "birthday", 3, 35, 17, Decimal("5.67"))
    ]
    assert collect_sorted(reconciliation_df.filter("difference <> 0")) == [
        ("2020-01", "product_sales", 10, 0, 10)
    ]


def test_supplies_are_allocated_by_rounded_bridge_weights(spark):
    tables = make_shop_tables(
        spark,
        breed=[{}, {"breed_name": "Moor"}],
        goat=[{}, {"breed_code": "B2"}],
        order_line=[
            make_goat_line(),
            make_goat_line(),
            make_goat_line("G2"),
            {"quantity": 10},
        ],
    )
    allocated_df = allocate_supplies_by_breed(
        *map(tables.get, ("order_header", "order_line", "goat", "breed"))
    )
    assert collect_sorted(allocated_df) == [
        ("B1", "Fell", 1, Decimal("0.6666"), Decimal("66.66")),
        ("B2", "Moor", 1, Decimal("0.3333"), Decimal("33.33")),
    ]


def test_cancelled_orders_overstate_and_reinstated_orders_understate_fact_revenue(
    spark,
):
    tables = make_shop_tables(
        spark,
        order_header=[{}, {"status": "cancelled"}],
        order_line=[{}, {"order_code": "O2", "quantity": 3}],
    )
    status_updates = [
        (
            row_id,
            datetime(2024, 4, 1),
            f"O{row_id}",
            "C1",
            "2024-03-01",
            status,
            "card",
            "1",
        )
        for row_id, status in ((1, "cancelled"), (2, "shipped"))
    ]
    messages_df = make_df(spark, SCHEMAS["stg_order_header"], status_updates)
    drift_df = status_drift(tables["order_header"], tables["order_line"], messages_df)
    assert collect_sorted(drift_df) == [("2024-03", 10, 30, -20, 1, 1)]
