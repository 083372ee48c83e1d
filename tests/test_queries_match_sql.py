"""Check every query with an exact result against its DuckDB reference SQL."""

import pyarrow.compute as pc
import pytest

from hayloft.analytics import sql as analytics_sql
from hayloft.cli import discover_queries
from hayloft.plans import sql as plans_sql
from hayloft.quality import sql as quality_sql
from hayloft.reports import sql as reports_sql
from hayloft.streaming import sql as streaming_sql
from tests.comparison import assert_same_table, run_sql
from tests.events import recorded

QUERIES = discover_queries()

STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (plans_sql, reports_sql, quality_sql, analytics_sql)
    for name in QUERIES
    if hasattr(module, name.upper())
} | {
    "stream_stage_deliveries": streaming_sql.STAGED_DELIVERIES,
    "stream_load_order_lines": streaming_sql.LOADED_ORDER_LINES,
    "stream_fact_sales": streaming_sql.SALES_FACTS,
    "stream_daily_revenue": streaming_sql.DAILY_REVENUE,
    "stream_dim_goat": streaming_sql.CURRENT_GOAT_VERSIONS,
    "stream_order_status": streaming_sql.ORDER_STATUSES,
    "stream_match_lines_to_orders": streaming_sql.LINES_MATCHED_TO_ORDERS,
    "stream_feed_health": streaming_sql.FEED_HEALTH,
}

# Key columns with non-deterministic values. The first in each list is the table's primary key.
SURROGATE_KEYS = {
    "dim_breed": ["breed_key"],
    "dim_customer": ["customer_key"],
    "dim_product_category": ["category_key"],
    "dim_product": ["product_key", "category_key"],
    "dim_goat_merge": ["goat_key"],
    "fact_sales": ["sales_key"],
    "restate_fact_sales": ["sales_key", "key_before"],
    "fact_rental": ["rental_key"],
    "bridge_order_goat": ["bridge_key"],
    "assign_surrogate_keys": ["sales_key", "key_after_first"],
}

UP, DOWN = "ascending", "descending"
ROW_ORDER = {
    "available_inventory": [("breed_name", UP), ("name", UP)],
    "customer_spend": [("grand_total", DOWN)],
    "monthly_revenue": [("month", UP)],
    "rental_utilisation": [("times_rented", DOWN), ("total_rental_revenue", DOWN)],
    "category_sales": [("revenue", DOWN)],
    "sales_rollup": [("year", UP), ("quarter", UP), ("line_type", UP)],
    "rental_seasonality": [("year", UP), ("month_num", UP), ("revenue", DOWN)],
    "breed_performance": [("total_revenue", DOWN)],
    "breed_performance_corrected": [("total_revenue", DOWN)],
    "customer_lifetime_value": [("lifetime_value", DOWN)],
    "customer_lifetime_value_corrected": [("lifetime_value", DOWN)],
    "category_revenue_share": [("year", UP), ("quarter", UP), ("revenue", DOWN)],
}

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, configure, data_dir, name):
    configure({"spark.sql.session.timeZone": "Europe/Berlin"})
    with recorded(spark) as metrics:
        actual = QUERIES[name](spark, data_dir).toArrow()

    keys = SURROGATE_KEYS.get(name, [])
    assert_same_table(actual.drop_columns(keys), run_sql(data_dir, STATEMENTS[name]))
    if keys:
        assert pc.count_distinct(actual[keys[0]]).as_py() == actual.num_rows
        assert pc.min(actual[keys[0]]).as_py() > 0
    if name in ROW_ORDER:
        assert actual.equals(actual.sort_by(ROW_ORDER[name]))
    assert not [
        operator for operator in UNSCALABLE_OPERATORS if operator in str(metrics.plans)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "dim_date",
        "dim_goat_backfill",
        "sales_rollup",
        "city_sales_cube",
        "revenue_trend",
        "daily_rental_occupancy",
        "category_paths",
        "category_subtree_revenue",
        "customer_identity_groups",
        "products_bought_together",
        "load_product_category",
        "stream_match_lines_to_orders",
    ],
)
def test_query_matches_reference_sql_on_empty_input(spark, empty_dir, name):
    actual = QUERIES[name](spark, empty_dir).toArrow()
    assert_same_table(actual, run_sql(empty_dir, STATEMENTS[name]))
