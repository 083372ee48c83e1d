"""DuckDB reference queries that the tests use to verify each data quality check."""

from hayloft.model.sql import (
    IN_CALENDAR,
    RECORDS,
    TRANSACTIONS,
    VALID_RECORDS,
    WAREHOUSE,
    money,
    parse_amount,
    parse_date,
    parse_boolean,
    parse_integer,
)

_FEED_COLUMNS = {
    "breed": "breed_code breed_name size_category origin_country description",
    "goat": "goat_code breed_code name birth_date gender color health_status available",
    "product_category": "category_code category_name parent_category_code",
    "product": "product_code category_code product_name description unit_price unit",
    "shop_customer": "customer_code email first_name last_name phone address registration_date",
    "order_header": "order_code customer_code order_date status payment_method total_amount",
    "order_line": "order_line_code order_code goat_code product_code quantity unit_price",
    "rental": (
        "rental_code customer_code goat_code rental_date return_date event_type rental_price status"
    ),
}

# One row per field of each well-formed record.
_CELLS = f"""{RECORDS},
layouts (feed, names) AS (VALUES {", ".join(map(str, _FEED_COLUMNS.items()))}),
cells AS MATERIALIZED (
    SELECT record_id, feed, f[1] AS code, unnest(split(names, ' ')) AS column_name,
        unnest(f) AS value
    FROM records JOIN layouts USING (feed) WHERE f IS NOT NULL
)"""

CHECK_PRIMARY_KEYS = f"""
WITH {RECORDS}
SELECT feed, f[1] AS code, IF(f[1] IS NULL, 'missing', 'repeated') AS problem,
    count(*) AS occurrences, count(DISTINCT f) AS variants, min(record_id) AS first_record_id
FROM records WHERE f IS NOT NULL
GROUP BY 1, 2, 3 HAVING occurrences > 1 OR code IS NULL"""

CHECK_UNIQUE_VALUES = f"""
WITH {VALID_RECORDS},
claims (feed, code, value, record_id) AS (
    SELECT 'breed', breed_code, arg_min(breed_name, record_id), min(record_id)
    FROM valid_breed ANTI JOIN breed USING (breed_code) GROUP BY 2
    UNION ALL SELECT 'shop_customer', customer_code, arg_min(email, record_id), min(record_id)
    FROM valid_shop_customer ANTI JOIN shop_customer USING (customer_code) GROUP BY 2
    UNION ALL SELECT 'breed', breed_code, breed_name, NULL FROM breed
    UNION ALL SELECT 'shop_customer', customer_code, email, NULL FROM shop_customer
)
SELECT *, count(*) OVER (PARTITION BY feed, value) AS holders FROM claims QUALIFY holders > 1"""

CHECK_FOREIGN_KEYS = f"""
WITH {_CELLS},
links (feed, column_name, parent, optional) AS (VALUES
    ('goat', 'breed_code', 'breed', false),
    ('product_category', 'parent_category_code', 'product_category', true),
    ('product', 'category_code', 'product_category', false),
    ('order_header', 'customer_code', 'shop_customer', false),
    ('order_line', 'order_code', 'order_header', false),
    ('order_line', 'goat_code', 'goat', true),
    ('order_line', 'product_code', 'product', true),
    ('rental', 'customer_code', 'shop_customer', false),
    ('rental', 'goat_code', 'goat', false)
),
known (parent, value) AS (
    SELECT feed, code FROM cells
    UNION SELECT 'breed', breed_code FROM breed
    UNION SELECT 'goat', goat_code FROM goat
    UNION SELECT 'product_category', category_code FROM product_category
    UNION SELECT 'product', product_code FROM product
    UNION SELECT 'shop_customer', customer_code FROM shop_customer
    UNION SELECT 'order_header', order_code FROM order_header
)
SELECT record_id, feed, column_name, value
FROM cells JOIN links USING (feed, column_name) ANTI JOIN known USING (parent, value)
WHERE value IS NOT NULL AND NOT (optional AND value = '')"""

CHECK_REQUIRED_VALUES = f"""
WITH {_CELLS}
SELECT record_id, feed, column_name, code FROM cells
WHERE value IS NULL
    AND column_name NOT IN
        ('origin_country', 'description', 'color', 'parent_category_code', 'phone', 'address')
    AND NOT (feed = 'order_line' AND column_name IN ('goat_code', 'product_code'))"""

CHECK_ALLOWED_VALUES = f"""
WITH {_CELLS},
choices (feed, column_name, allowed) AS (VALUES
    ('breed', 'size_category', ['mini', 'dwarf', 'standard']),
    ('goat', 'gender', ['male', 'female']),
    ('goat', 'health_status', ['healthy', 'vaccinated', 'quarantine']),
    ('order_header', 'status', ['new', 'processing', 'shipped', 'delivered', 'cancelled']),
    ('order_header', 'payment_method', ['card', 'cash', 'transfer']),
    ('rental', 'event_type', ['photoshoot', 'birthday', 'petting_zoo', 'corporate', 'other']),
    ('rental', 'status', ['booked', 'active', 'completed', 'cancelled'])
)
SELECT record_id, feed, column_name, value FROM cells JOIN choices USING (feed, column_name)
WHERE value IS NOT NULL AND NOT list_contains(allowed, value)"""

CHECK_RANGES = f"""
WITH {_CELLS}
SELECT record_id, feed, column_name, value FROM cells
WHERE CASE WHEN column_name LIKE '%price' THEN {parse_amount("value", 10)} <= 0
    WHEN column_name = 'quantity' THEN {parse_integer("value")} <= 0
    WHEN column_name = 'total_amount' THEN {parse_amount("value", 12)} < 0 END"""

CHECK_ROW_RULES = f"""
WITH {RECORDS}
SELECT record_id, feed, f[1] AS code,
    CASE WHEN feed = 'order_line' AND f[3] <> '' AND f[4] <> '' THEN 'goat_and_product'
        WHEN feed = 'order_line' AND concat(f[3], f[4]) = '' THEN 'no_item'
        WHEN feed = 'rental' AND {parse_date("f[5]")} < {parse_date("f[4]")} THEN 'return_before_start'
    END AS problem
FROM records WHERE f IS NOT NULL AND problem IS NOT NULL"""

CHECK_TYPES = f"""
WITH {_CELLS},
judged AS (
    SELECT *,
        CASE WHEN column_name LIKE '%code' OR column_name IN ('size_category', 'unit') THEN 20
            WHEN column_name = 'status' THEN IF(feed = 'rental', 20, 30)
            WHEN column_name = 'gender' THEN 10
            WHEN column_name IN ('health_status', 'phone', 'payment_method') THEN 30
            WHEN column_name IN ('color', 'event_type') THEN 50
            WHEN column_name IN ('first_name', 'last_name') THEN 80
            WHEN column_name IN ('breed_name', 'origin_country', 'name', 'category_name') THEN 100
            WHEN column_name IN ('product_name', 'email') THEN 150
        END < length(value) AS too_long,
        CASE WHEN column_name LIKE '%date' THEN {parse_date("value")} IS NULL
            WHEN column_name LIKE '%price' THEN {parse_amount("value", 10)} IS NULL
            WHEN column_name = 'total_amount' THEN {parse_amount("value", 12)} IS NULL
            WHEN column_name = 'quantity' THEN {parse_integer("value")} IS NULL
            WHEN column_name = 'available' THEN {parse_boolean("value")} IS NULL
        END AS unreadable
    FROM cells WHERE value IS NOT NULL
)
SELECT record_id, feed, column_name, IF(too_long, 'too_long', 'unreadable') AS problem, value
FROM judged WHERE too_long OR unreadable
UNION ALL SELECT record_id, feed, 'line_total', 'overflow', NULL FROM records
WHERE feed = 'order_line'
    AND abs({parse_integer("f[5]")} * ({parse_amount("f[6]", 10)})::DECIMAL(24, 2)) >= 10000000000"""


def _build_changes_sql(feed: str, columns: str) -> str:
    key, *value_columns = columns.split()
    diff_exprs = ", ".join(
        f"IF(sent.{c} IS DISTINCT FROM kept.{c}, '{c}', NULL)" for c in value_columns
    )
    return f"""
    SELECT record_id, '{feed}' AS feed, {key} AS code,
        [c FOR c IN [{diff_exprs}] IF c IS NOT NULL] AS changed_columns
    FROM valid_{feed} AS sent JOIN {feed} AS kept USING ({key})"""


IGNORED_RESENDS = f"""
WITH {VALID_RECORDS}
FROM ({" UNION ALL ".join(_build_changes_sql(*layout) for layout in _FEED_COLUMNS.items())})
WHERE len(changed_columns) > 0"""

CHECK_CALENDAR_COVERAGE = f"""
WITH days (column_name, missing_date, code) AS (
    SELECT 'order_date', order_date, order_code FROM order_header
    UNION ALL SELECT 'rental_date', rental_date, rental_code FROM rental
    UNION ALL SELECT 'return_date', return_date, rental_code FROM rental
)
SELECT column_name, missing_date, count(*) AS row_count, min(code) AS first_code
FROM days WHERE missing_date NOT {IN_CALENDAR} GROUP BY ALL"""

ORDER_TOTAL_RECONCILIATION = f"""
WITH {TRANSACTIONS},
compared AS (
    SELECT order_code, total_amount, count(order_line_code) AS line_count,
        {money("sum(amount)")} AS lines_total, total_amount - lines_total AS difference
    FROM order_header FULL JOIN priced USING (order_code) GROUP BY 1, 2
)
SELECT *, CASE WHEN total_amount IS NULL THEN 'no_header' WHEN line_count = 0 THEN 'no_lines'
    WHEN difference > 0 THEN 'header_higher' WHEN difference < 0 THEN 'header_lower' END AS finding
FROM compared WHERE finding IS NOT NULL"""

RENTAL_DOUBLE_BOOKINGS = f"""
WITH {TRANSACTIONS}, bookings AS (FROM rented WHERE rental_date <= return_date)
SELECT one.rental_code, one.goat_code, one.rental_date, one.return_date, count(*) AS clashes
FROM bookings AS one JOIN bookings AS other USING (goat_code)
WHERE one.rental_code <> other.rental_code
    AND one.rental_date <= other.return_date AND other.rental_date <= one.return_date
GROUP BY ALL"""

SOLD_GOAT_CONFLICTS = f"""
WITH {TRANSACTIONS},
sales AS (
    SELECT goat_code, min(order_date) AS first_sold, count(DISTINCT order_code) AS times_sold
    FROM sold GROUP BY ALL
)
FROM (
    SELECT sales.*, (SELECT count(*) FROM rented WHERE rented.goat_code = sales.goat_code
                     AND rental_date > first_sold) AS rentals_after_sale, available
    FROM sales JOIN goat USING (goat_code)
) WHERE times_sold > 1 OR rentals_after_sale > 0 OR available"""

WAREHOUSE_RECONCILIATION = f"""
WITH {WAREHOUSE},
takings (day, stream, operational, warehouse) AS (
    SELECT order_date, 'goat_sales', amount, 0 FROM sold WHERE goat_code IS NOT NULL
    UNION ALL SELECT order_date, 'product_sales', IF(product_code IS NULL, 0, amount), 0 FROM sold
    UNION ALL SELECT rental_date, 'rental_revenue', rental_price, 0 FROM rented
    UNION ALL SELECT order_date, kind || '_sales', 0, amount
    FROM sale_facts WHERE status <> 'cancelled'
    UNION ALL SELECT rental_date, 'rental_revenue', 0, rental_price
    FROM rental_facts WHERE status <> 'cancelled'
),
streams (name) AS (VALUES ('goat_sales'), ('product_sales'), ('rental_revenue'))
SELECT strftime(day, '%Y-%m') AS month, name AS stream,
    {money("sum(operational) FILTER (takings.stream = name)")} AS operational_revenue,
    {money("sum(warehouse) FILTER (takings.stream = name)")} AS warehouse_revenue,
    operational_revenue - warehouse_revenue AS difference
FROM takings, streams GROUP BY 1, 2"""
