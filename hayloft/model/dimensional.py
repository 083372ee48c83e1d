"""The warehouse schema: six dimension tables, a weighted bridge table and two fact tables.

Surrogate keys are 64-bit because 32-bit keys would cap a fact table at two billion rows. Length and
enum constraints are not repeated here; they are enforced when the operational tables are loaded.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
)

from hayloft.model.operational import PRICE, TOTAL
from hayloft.specs import Field, ForeignKeyTarget, TableSpec

WEIGHT = DecimalType(5, 4)

# SCD Type 2 columns: only a change to one of these creates a new version of a goat.
TRACKED_GOAT_COLUMNS = ("health_status", "available")


def _key(name: str, *, of: str | None = None, required: bool = True) -> Field:
    """Define a surrogate key, or a foreign key to the dimension `of` if given."""
    return Field(
        name,
        LongType(),
        required=required,
        parent=ForeignKeyTarget(of, name) if of else None,
    )


def _day(name: str) -> Field:
    return Field(name, IntegerType(), parent=ForeignKeyTarget("dim_date", "date_key"))


# Load date of the fact's source row. Lets an incremental refresh skip fully loaded days.
_SOURCE_LOADED_ON = Field("loaded_on", DateType(), bookkeeping=True)

DIM_DATE = TableSpec(
    "dim_date",
    (
        Field("date_key", IntegerType()),
        Field("full_date", DateType(), unique=True),
        Field("day_of_week", ShortType()),
        Field("day_name"),
        Field("day_of_month", ShortType()),
        Field("month_num", ShortType()),
        Field("month_name"),
        Field("quarter", ShortType()),
        Field("year", ShortType()),
        Field("is_weekend", BooleanType()),
    ),
)

DIM_BREED = TableSpec(
    "dim_breed",
    (
        _key("breed_key"),
        Field("breed_code", unique=True),
        Field("breed_name"),
        Field("size_category"),
        Field("origin_country", required=False),
    ),
    cluster_by=("breed_code",),
)

# A goat can change twice in a day, so its rows are identified by `version`, not `valid_from`.
DIM_GOAT = TableSpec(
    "dim_goat",
    (
        _key("goat_key"),
        Field("goat_code"),
        Field("version", IntegerType()),
        _key("breed_key", of="dim_breed"),
        Field("breed_code"),
        Field("name"),
        Field("birth_date", DateType()),
        Field("gender"),
        Field("color", required=False),
        Field("health_status"),
        Field("available", BooleanType()),
        Field("valid_from", DateType()),
        Field("valid_to", DateType(), required=False),
        Field("is_current", BooleanType(), default=True),
    ),
    cluster_by=("goat_code",),
)

DIM_CUSTOMER = TableSpec(
    "dim_customer",
    (
        _key("customer_key"),
        Field("customer_code", unique=True),
        Field("email"),
        Field("first_name"),
        Field("last_name"),
        Field("city", required=False),
        Field("registration_date", DateType()),
    ),
    cluster_by=("customer_code",),
)

DIM_PRODUCT_CATEGORY = TableSpec(
    "dim_product_category",
    (
        _key("category_key"),
        Field("category_code", unique=True),
        Field("category_name"),
        Field("parent_category_code", required=False),
        Field("parent_category_name", required=False),
    ),
    short_name="dim_product_cat",
    cluster_by=("category_code",),
)

DIM_PRODUCT = TableSpec(
    "dim_product",
    (
        _key("product_key"),
        Field("product_code", unique=True),
        _key("category_key", of="dim_product_category"),
        Field("product_name"),
        Field("unit_price", PRICE),
        Field("unit"),
    ),
    cluster_by=("product_code",),
)

BRIDGE_ORDER_GOAT = TableSpec(
    "bridge_order_goat",
    (
        _key("bridge_key"),
        Field("order_code"),
        _key("goat_key", of="dim_goat"),
        Field("weight_factor", WEIGHT, default=1),
    ),
    cluster_by=("order_code",),
)

FACT_SALES = TableSpec(
    "fact_sales",
    (
        _key("sales_key"),
        Field("order_code"),
        Field("order_line_code", unique=True),
        _day("date_key"),
        _key("customer_key", of="dim_customer"),
        _key("product_key", of="dim_product", required=False),
        _key("goat_key", of="dim_goat", required=False),
        Field("line_type", allowed=("product", "goat")),
        Field("quantity", IntegerType()),
        Field("unit_price", PRICE),
        Field("line_total", TOTAL),
        Field("payment_method"),
        Field("order_status"),
        _SOURCE_LOADED_ON,
    ),
    cluster_by=("date_key", "order_code"),
)

FACT_RENTAL = TableSpec(
    "fact_rental",
    (
        _key("rental_key"),
        Field("rental_code", unique=True),
        _day("start_date_key"),
        _day("end_date_key"),
        _key("customer_key", of="dim_customer"),
        _key("goat_key", of="dim_goat"),
        Field("event_type"),
        Field("rental_days", IntegerType()),
        Field("rental_price", PRICE),
        Field("rental_status"),
        _SOURCE_LOADED_ON,
    ),
    cluster_by=("start_date_key",),
)

# In dependency order: dimensions come before the tables that reference them.
TABLES = (
    DIM_DATE,
    DIM_BREED,
    DIM_GOAT,
    DIM_CUSTOMER,
    DIM_PRODUCT_CATEGORY,
    DIM_PRODUCT,
    BRIDGE_ORDER_GOAT,
    FACT_SALES,
    FACT_RENTAL,
)
