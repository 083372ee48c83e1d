"""The operational schema: eight normalized tables that feeds are loaded into."""

from pyspark.sql.types import BooleanType, DateType, DecimalType, IntegerType

from hayloft.specs import Default, Field, ForeignKeyTarget, RowRule, TableSpec

# Allowed values for each enum column.
SIZE_CATEGORIES = ("mini", "dwarf", "standard")
GENDERS = ("male", "female")
HEALTH_STATUSES = ("healthy", "vaccinated", "quarantine")
ORDER_STATUSES = ("new", "processing", "shipped", "delivered", "cancelled")
PAYMENT_METHODS = ("card", "cash", "transfer")
EVENT_TYPES = ("photoshoot", "birthday", "petting_zoo", "corporate", "other")
RENTAL_STATUSES = ("booked", "active", "completed", "cancelled")

PRICE = DecimalType(10, 2)
TOTAL = DecimalType(12, 2)
CODE_LENGTH = 20


def _code(name: str, *, of: str | None = None, required: bool = True) -> Field:
    """Define a natural key, or a foreign key to the same-named column in table `of` if given."""
    parent = ForeignKeyTarget(of, name) if of else None
    return Field(name, max_length=CODE_LENGTH, required=required, parent=parent)


_LOADED_ON = Field("loaded_on", DateType(), default=Default.RUN_DATE, bookkeeping=True)

BREED = TableSpec(
    "breed",
    (
        _code("breed_code"),
        Field("breed_name", max_length=100, unique=True),
        Field("size_category", max_length=20, allowed=SIZE_CATEGORIES),
        Field("origin_country", max_length=100, required=False),
        Field("description", required=False),
    ),
)

GOAT = TableSpec(
    "goat",
    (
        _code("goat_code"),
        _code("breed_code", of="breed"),
        Field("name", max_length=100),
        Field("birth_date", DateType()),
        Field("gender", max_length=10, allowed=GENDERS),
        Field("color", max_length=50, required=False),
        Field(
            "health_status", max_length=30, allowed=HEALTH_STATUSES, default="healthy"
        ),
        Field("available", BooleanType(), default=True),
    ),
    cluster_by=("available",),
)

PRODUCT_CATEGORY = TableSpec(
    "product_category",
    (
        _code("category_code"),
        Field("category_name", max_length=100),
        Field(
            "parent_category_code",
            max_length=CODE_LENGTH,
            required=False,
            parent=ForeignKeyTarget("product_category", "category_code"),
        ),
    ),
    short_name="product_cat",
)

PRODUCT = TableSpec(
    "product",
    (
        _code("product_code"),
        _code("category_code", of="product_category"),
        Field("product_name", max_length=150),
        Field("description", required=False),
        Field("unit_price", PRICE, above=0),
        Field("unit", max_length=20, default="pcs"),
    ),
)

CUSTOMER = TableSpec(
    "shop_customer",
    (
        _code("customer_code"),
        Field("email", max_length=150, unique=True),
        Field("first_name", max_length=80),
        Field("last_name", max_length=80),
        Field("phone", max_length=30, required=False),
        Field("address", required=False),
        Field("registration_date", DateType(), default=Default.RUN_DATE),
    ),
    short_name="customer",
)

ORDER_HEADER = TableSpec(
    "order_header",
    (
        _code("order_code"),
        _code("customer_code", of="shop_customer"),
        Field("order_date", DateType(), default=Default.RUN_DATE),
        Field("status", max_length=30, allowed=ORDER_STATUSES, default="new"),
        Field("payment_method", max_length=30, allowed=PAYMENT_METHODS),
        Field("total_amount", TOTAL, at_least=0),
        _LOADED_ON,
    ),
    cluster_by=("order_date",),
)

ORDER_LINE = TableSpec(
    "order_line",
    (
        _code("order_line_code"),
        _code("order_code", of="order_header"),
        _code("goat_code", of="goat", required=False),
        _code("product_code", of="product", required=False),
        Field("quantity", IntegerType(), above=0, default=1),
        Field("unit_price", PRICE, above=0),
        Field(
            "line_total",
            TOTAL,
            generated=lambda row: row["quantity"] * row["unit_price"],
        ),
        _LOADED_ON,
    ),
    rules=(
        RowRule(
            "goat_and_product",
            lambda row: row["goat_code"].isNotNull() & row["product_code"].isNotNull(),
        ),
        RowRule(
            "no_item",
            lambda row: row["goat_code"].isNull() & row["product_code"].isNull(),
        ),
    ),
    cluster_by=("loaded_on", "order_code"),
)

RENTAL = TableSpec(
    "rental",
    (
        _code("rental_code"),
        _code("customer_code", of="shop_customer"),
        _code("goat_code", of="goat"),
        Field("rental_date", DateType()),
        Field("return_date", DateType()),
        Field("event_type", max_length=50, allowed=EVENT_TYPES),
        Field("rental_price", PRICE, above=0),
        Field("status", max_length=20, allowed=RENTAL_STATUSES, default="booked"),
        _LOADED_ON,
    ),
    rules=(
        RowRule(
            "return_before_start", lambda row: row["return_date"] < row["rental_date"]
        ),
    ),
    cluster_by=("rental_date",),
)

# In dependency order: parent tables come before the tables that reference them.
TABLES = (
    BREED,
    GOAT,
    PRODUCT_CATEGORY,
    PRODUCT,
    CUSTOMER,
    ORDER_HEADER,
    ORDER_LINE,
    RENTAL,
)
