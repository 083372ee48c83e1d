"""Transformations from operational rows to fact and bridge rows with dimension surrogate keys.

A fact references the goat version that is current at load time, not the one valid on its date.
Cancelled orders and rentals are also loaded as facts; reports filter on status.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hayloft.functions.dates import date_key, inclusive_days
from hayloft.model.dimensional import WEIGHT
from hayloft.model.operational import ORDER_LINE
from hayloft.model.sales import line_type
from hayloft.operators.constraints import with_generated_columns
from hayloft.operators.dimensional import with_equal_weights
from hayloft.operators.incremental import filter_new_keys
from hayloft.operators.skew import balanced_lookup, sparse_lookup


def build_sales_facts(
    lines: DataFrame,
    headers: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame | None,
    dim_goat: DataFrame | None,
) -> DataFrame:
    """Build one fact per order line whose order and customer exist. Unknown items get a null key.

    The customer is looked up once per order, and lines are joined to orders last so that the
    item lookups shuffle narrow rows. A lookup is skipped if its dimension is None.
    """
    customers = _select_customer_keys(dim_customer)
    orders = balanced_lookup(
        headers, customers, "customer_code", "order_code", "inner"
    ).select(
        "order_code",
        date_key("order_date").alias("date_key"),
        "customer_key",
        "payment_method",
        F.col("status").alias("order_status"),
    )
    null_key = F.lit(None).cast("long")
    if dim_goat is None:
        items = lines.withColumn("goat_key", null_key)
    else:
        items = sparse_lookup(lines, _select_current_goat_keys(dim_goat), "goat_code")
    if dim_product is None:
        items = items.withColumn("product_key", null_key)
    else:
        products = dim_product.select("product_code", "product_key")
        items = balanced_lookup(
            items, products, "product_code", "order_line_code", origin=lines
        )
    sales = items.join(orders, "order_code").withColumn("line_type", line_type())
    return with_generated_columns(sales, ORDER_LINE)


def build_rental_facts(
    rentals: DataFrame, dim_customer: DataFrame, dim_goat: DataFrame
) -> DataFrame:
    """Build one fact per rental whose customer exists and whose goat has a current version."""
    return (
        rentals.join(_select_customer_keys(dim_customer), "customer_code")
        .join(_select_current_goat_keys(dim_goat), "goat_code")
        .withColumns(
            {
                "start_date_key": date_key("rental_date"),
                "end_date_key": date_key("return_date"),
                "rental_days": inclusive_days("rental_date", "return_date"),
                "rental_status": F.col("status"),
            }
        )
    )


def build_new_bridge_rows(
    lines: DataFrame, dim_goat: DataFrame, existing: DataFrame
) -> DataFrame:
    """Build one row per goat line whose order is not yet linked to the goat's current version.

    An order's new rows get equal weights that sum to 1, regardless of quantity. Existing weights
    are not recalculated, so a late-arriving line or a new goat version increases the order's
    total weight. A goat that appears on two lines produces two rows.
    """
    goat_lines = lines.join(_select_current_goat_keys(dim_goat), "goat_code")
    new_rows = filter_new_keys(goat_lines, existing, ["order_code", "goat_key"])
    return with_equal_weights(new_rows, "order_code", "order_line_code", WEIGHT)


def _select_customer_keys(dim_customer: DataFrame) -> DataFrame:
    return dim_customer.select("customer_code", "customer_key")


def _select_current_goat_keys(dim_goat: DataFrame) -> DataFrame:
    return dim_goat.filter("is_current").select("goat_code", "goat_key")
