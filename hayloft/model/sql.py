"""Common table expressions for the DuckDB reference queries that tests compare results against.

Each package defines its reference queries in its own `sql` module. They read the dataset's tables
as views and favor clarity over performance. Validation rules are reimplemented by hand rather than
derived from the table definitions, so that the definitions are tested as well.
"""


def parse_date(expr: str) -> str:
    """Return SQL that parses a string as a date, or yields null if it is invalid."""
    matches_format = (
        f"regexp_full_match({expr}, ' *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} *')"
    )
    return f"IF({matches_format} AND trim({expr}) >= '0001', TRY_CAST(trim({expr}) AS DATE), NULL)"


def parse_amount(expr: str, precision: int) -> str:
    """Return SQL that parses a string as a decimal rounded to cents, or yields null if invalid."""
    matches_format = (
        f"regexp_full_match({expr}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *')"
    )
    return (
        f"IF({matches_format}, TRY_CAST(trim({expr}) AS DECIMAL({precision}, 2)), NULL)"
    )


def parse_integer(expr: str) -> str:
    """Return SQL that parses a string as a 32-bit integer, or yields null if it is invalid."""
    return f"IF(regexp_full_match({expr}, ' *[+-]?[0-9]+ *'), TRY_CAST(trim({expr}) AS INT), NULL)"


def parse_boolean(expr: str) -> str:
    """Return SQL that parses a string as a boolean, or yields null if it is invalid."""
    normalized = f"lower(trim({expr}, ' '))"
    return f"""CASE WHEN {normalized} IN ('true', 't', 'yes', 'y', 'on', '1') THEN true
        WHEN {normalized} IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END"""


def money(amount: str) -> str:
    """Return SQL that casts an amount to the reporting decimal type, replacing null with 0."""
    return f"coalesce({amount}, 0)::DECIMAL(38, 2)"


def ratio(numerator: str, denominator: str, places: int = 2) -> str:
    """Return SQL for a quotient rounded half away from zero.

    Uses integer arithmetic because DuckDB performs regular division in floating point.
    """
    dividend = f"(({numerator}) * 100)::HUGEINT"
    divisor = f"nullif((({denominator}) * 100)::HUGEINT, 0)"
    magnitude = (
        f"(2 * abs({dividend}) * {10**places} + abs({divisor})) // (2 * abs({divisor}))"
    )
    signed = f"(sign({dividend}) * sign({divisor}) * ({magnitude}))::DECIMAL(30, 0)"
    return f"({signed} * {10**-places:.{places}f})::DECIMAL(38, {places})"


# `f` is the array of parsed fields, or null if the record is malformed.
RECORDS = r"""
tokenised AS (
    SELECT *, regexp_extract_all(',' || raw_text, ',("(?:[^"]|"")*"|[^,"\r\n]*)', 1) AS tokens
    FROM csv_record
    JOIN (VALUES ('breed', 5), ('goat', 8), ('product_category', 3), ('product', 6),
                 ('shop_customer', 7), ('order_header', 6), ('order_line', 6), ('rental', 8)
    ) AS feeds (feed, width) USING (feed)
    WHERE line_no <> 1
),
records AS MATERIALIZED (
    SELECT record_id, delivered_on, feed, file_name,
        IF(len(tokens) = width AND array_to_string(tokens, ',') = raw_text,
           [IF(t LIKE '"%', replace(t[2:-2], '""', '"'), nullif(t, '')) FOR t IN tokens],
           NULL) AS f
    FROM tokenised
)"""


def _valid_orders(source: str) -> str:
    return f"""
    SELECT * EXCLUDE (f), f[1] AS order_code, f[2] AS customer_code,
        {parse_date("f[3]")} AS order_date, f[4] AS status, f[5] AS payment_method,
        {parse_amount("f[6]", 12)} AS total_amount
    FROM ({source})
    WHERE length(f[1]) <= 20 AND length(f[2]) <= 20 AND order_date IS NOT NULL
        AND f[4] IN ('new', 'processing', 'shipped', 'delivered', 'cancelled')
        AND f[5] IN ('card', 'cash', 'transfer') AND total_amount >= 0"""


def _valid_lines(source: str) -> str:
    return f"""
    SELECT * EXCLUDE (f), f[1] AS order_line_code, f[2] AS order_code,
        nullif(f[3], '') AS goat_code, nullif(f[4], '') AS product_code,
        {parse_integer("f[5]")} AS quantity, {parse_amount("f[6]", 10)} AS unit_price,
        TRY_CAST(quantity * unit_price::DECIMAL(24, 2) AS DECIMAL(12, 2)) AS line_total
    FROM ({source})
    WHERE length(f[1]) <= 20 AND length(f[2]) <= 20
        AND (goat_code IS NULL) <> (product_code IS NULL)
        AND length(coalesce(goat_code, product_code)) <= 20
        AND quantity > 0 AND unit_price > 0 AND line_total IS NOT NULL"""


# One `valid_<feed>` CTE per feed, with `record_id` and the typed fields of its valid records.
VALID_RECORDS = f"""{RECORDS},
valid_breed AS (
    SELECT record_id, f[1] AS breed_code, f[2] AS breed_name, f[3] AS size_category,
        nullif(f[4], '') AS origin_country, nullif(f[5], '') AS description
    FROM records
    WHERE feed = 'breed' AND length(f[1]) <= 20 AND length(f[2]) <= 100
        AND f[3] IN ('mini', 'dwarf', 'standard') AND length(coalesce(f[4], '')) <= 100
),
valid_goat AS (
    SELECT record_id, f[1] AS goat_code, f[2] AS breed_code, f[3] AS name,
        {parse_date("f[4]")} AS birth_date, f[5] AS gender, nullif(f[6], '') AS color,
        f[7] AS health_status, {parse_boolean("f[8]")} AS available
    FROM records
    WHERE feed = 'goat' AND length(f[1]) <= 20 AND length(f[2]) <= 20 AND length(f[3]) <= 100
        AND birth_date IS NOT NULL AND f[5] IN ('male', 'female')
        AND length(coalesce(f[6], '')) <= 50 AND f[7] IN ('healthy', 'vaccinated', 'quarantine')
        AND available IS NOT NULL
),
valid_product_category AS (
    SELECT record_id, f[1] AS category_code, f[2] AS category_name,
        nullif(f[3], '') AS parent_category_code
    FROM records
    WHERE feed = 'product_category' AND length(f[1]) <= 20 AND length(f[2]) <= 100
        AND length(coalesce(f[3], '')) <= 20
),
valid_product AS (
    SELECT record_id, f[1] AS product_code, f[2] AS category_code, f[3] AS product_name,
        nullif(f[4], '') AS description, {parse_amount("f[5]", 10)} AS unit_price, f[6] AS unit
    FROM records
    WHERE feed = 'product' AND length(f[1]) <= 20 AND length(f[2]) <= 20 AND length(f[3]) <= 150
        AND unit_price > 0 AND length(f[6]) <= 20
),
valid_shop_customer AS (
    SELECT record_id, f[1] AS customer_code, f[2] AS email, f[3] AS first_name, f[4] AS last_name,
        nullif(f[5], '') AS phone, nullif(f[6], '') AS address,
        {parse_date("f[7]")} AS registration_date
    FROM records
    WHERE feed = 'shop_customer' AND length(f[1]) <= 20 AND length(f[2]) <= 150
        AND length(f[3]) <= 80 AND length(f[4]) <= 80 AND length(coalesce(f[5], '')) <= 30
        AND registration_date IS NOT NULL
),
valid_order_header AS (
    {_valid_orders("SELECT record_id, f FROM records WHERE feed = 'order_header'")}
),
valid_order_line AS (
    {_valid_lines("SELECT record_id, f FROM records WHERE feed = 'order_line'")}
),
valid_rental AS (
    SELECT record_id, f[1] AS rental_code, f[2] AS customer_code, f[3] AS goat_code,
        {parse_date("f[4]")} AS rental_date, {parse_date("f[5]")} AS return_date, f[6] AS event_type,
        {parse_amount("f[7]", 10)} AS rental_price, f[8] AS status
    FROM records
    WHERE feed = 'rental' AND length(f[1]) <= 20 AND length(f[2]) <= 20 AND length(f[3]) <= 20
        AND rental_date <= return_date AND rental_price > 0
        AND f[6] IN ('photoshoot', 'birthday', 'petting_zoo', 'corporate', 'other')
        AND f[8] IN ('booked', 'active', 'completed', 'cancelled')
)"""

_ORDER_MESSAGES = """SELECT row_id, sent_at,
    [order_code, customer_code, order_date, status, payment_method, total_amount] AS f
    FROM stg_order_header"""
_LINE_MESSAGES = """SELECT row_id, sent_at,
    [order_line_code, order_code, goat_code, product_code, quantity, unit_price] AS f
    FROM stg_order_line"""

VALID_MESSAGES = f"""
order_messages AS ({_valid_orders(_ORDER_MESSAGES)}),
line_messages AS ({_valid_lines(_LINE_MESSAGES)}),
first_new_orders AS (
    SELECT DISTINCT ON (order_code) * EXCLUDE (sent_at)
    FROM order_messages ANTI JOIN order_header USING (order_code) ORDER BY row_id
),
first_new_lines AS (
    SELECT DISTINCT ON (order_line_code) * EXCLUDE (sent_at)
    FROM line_messages ANTI JOIN order_line USING (order_line_code) ORDER BY row_id
),
latest_orders AS (
    SELECT DISTINCT ON (order_code) * FROM order_messages ORDER BY sent_at DESC, row_id DESC
)"""

TRANSACTIONS = """
priced AS (SELECT *, quantity * unit_price::DECIMAL(24, 2) AS amount FROM order_line),
ordered AS (
    SELECT priced.*, customer_code, order_date, status, payment_method,
        order_header.loaded_on AS order_loaded_on, IF(goat_code IS NULL, 'product', 'goat') AS kind
    FROM priced JOIN order_header USING (order_code)
),
sold AS (FROM ordered WHERE status <> 'cancelled'),
rented AS (FROM rental WHERE status <> 'cancelled')"""

IN_CALENDAR = "BETWEEN DATE '2021-01-01' AND DATE '2026-12-31'"

# Expected warehouse contents after the initial load, keyed by natural keys.
WAREHOUSE = f"""{TRANSACTIONS},
herd AS (FROM goat JOIN breed USING (breed_code)),
categories AS (
    SELECT child.*, (SELECT category_name FROM product_category
                     WHERE category_code = child.parent_category_code) AS parent_category_name
    FROM product_category AS child
),
catalogue AS (
    SELECT product_code, category_name, parent_category_name
    FROM product JOIN categories USING (category_code)
),
accounts AS (
    SELECT *, trim(regexp_extract(address, '^[^,]*,([^,]*)', 1), ' ') AS city,
        concat_ws(' ', first_name, last_name) AS customer_name
    FROM shop_customer
),
sale_facts AS (
    FROM ordered SEMI JOIN shop_customer USING (customer_code) WHERE order_date {IN_CALENDAR}
),
dated_rentals AS (
    FROM rental SEMI JOIN shop_customer USING (customer_code)
    WHERE rental_date {IN_CALENDAR} AND return_date {IN_CALENDAR}
),
rental_facts AS (FROM dated_rentals SEMI JOIN herd USING (goat_code))"""

GOAT_HISTORY = """
extracts AS (SELECT DISTINCT * FROM goat_snapshot),
openings AS (
    SELECT now.* FROM extracts AS now
    ASOF LEFT JOIN extracts AS was ON now.goat_code = was.goat_code AND now.taken_at > was.taken_at
    WHERE was.goat_code IS NULL
        OR (now.health_status, now.available) <> (was.health_status, was.available)
),
goat_history AS (
    SELECT *, (row_number() OVER in_time)::INT AS version, taken_at::DATE AS valid_from,
        lead(taken_at::DATE) OVER in_time - 1 AS valid_to
    FROM openings WINDOW in_time AS (PARTITION BY goat_code ORDER BY taken_at)
)"""


def goats_as_of(as_of_date: str) -> str:
    """Return a query for each goat's latest snapshot on or before `as_of_date`."""
    return f"""SELECT DISTINCT ON (goat_code) * EXCLUDE (taken_at) FROM goat_snapshot
    WHERE taken_at::DATE <= DATE '{as_of_date}' ORDER BY taken_at DESC"""
