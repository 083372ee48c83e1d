"""DuckDB reference queries that give the expected output of each batch job in the tests.

Surrogate key columns are omitted because their values are non-deterministic.
"""

from hayloft.model.sql import (
    GOAT_HISTORY,
    IN_CALENDAR,
    RECORDS,
    VALID_MESSAGES,
    VALID_RECORDS,
    WAREHOUSE,
    goats_as_of,
    money,
    ratio,
)
from hayloft.reports import sql as reports

_KEYS = {
    "breed": "breed_code",
    "goat": "goat_code",
    "product_category": "category_code",
    "product": "product_code",
    "shop_customer": "customer_code",
    "order_header": "order_code",
    "order_line": "order_line_code",
    "rental": "rental_code",
}

_FIRST_UNSEEN = ",".join(f"""
first_{feed} AS MATERIALIZED (
    SELECT DISTINCT ON ({key}) * FROM valid_{feed} ANTI JOIN {feed} USING ({key})
    ORDER BY {"parent_category_code IS NOT NULL, " * (feed == "product_category")}record_id
)""" for feed, key in _KEYS.items())


def _build_inserts_sql(*, parents_load_too: bool) -> str:
    """Build one `new_<feed>` CTE per feed, containing the rows that a load inserts."""

    def build_fk_check(feed: str) -> str:
        key = _KEYS[feed]
        new_keys_sql = (
            f" UNION ALL SELECT {key} FROM new_{feed}" if parents_load_too else ""
        )
        return f"({key} IS NULL OR {key} IN (SELECT {key} FROM {feed}{new_keys_sql}))"

    return f"""{VALID_RECORDS}, {_FIRST_UNSEEN},
new_breed AS (
    SELECT DISTINCT ON (breed_name) * FROM first_breed ANTI JOIN breed USING (breed_name)
    ORDER BY record_id
),
new_shop_customer AS (
    SELECT DISTINCT ON (email) * FROM first_shop_customer ANTI JOIN shop_customer USING (email)
    ORDER BY record_id
),
cut_off (category_code) AS (
    SELECT parent_category_code FROM first_product_category
    WHERE parent_category_code NOT IN (SELECT category_code FROM product_category)
        AND parent_category_code NOT IN (SELECT category_code FROM first_product_category)
    UNION SELECT child.category_code FROM first_product_category AS child
    JOIN cut_off ON parent_category_code = cut_off.category_code
),
new_product_category AS (FROM first_product_category ANTI JOIN cut_off USING (category_code)),
new_goat AS (FROM first_goat WHERE {build_fk_check("breed")}),
new_product AS (FROM first_product WHERE {build_fk_check("product_category")}),
new_order_header AS (FROM first_order_header WHERE {build_fk_check("shop_customer")}),
new_order_line AS (
    FROM first_order_line WHERE {build_fk_check("order_header")} AND {build_fk_check("goat")} AND {build_fk_check("product")}
),
new_rental AS (FROM first_rental WHERE {build_fk_check("shop_customer")} AND {build_fk_check("goat")})"""


def _build_single_feed_sql(feed: str) -> str:
    insert_ctes = _build_inserts_sql(parents_load_too=False)
    return f"WITH RECURSIVE {insert_ctes} SELECT * EXCLUDE (record_id) FROM new_{feed}"


LOAD_BREED = _build_single_feed_sql("breed")
LOAD_GOAT = _build_single_feed_sql("goat")
LOAD_PRODUCT_CATEGORY = _build_single_feed_sql("product_category")
LOAD_PRODUCT = _build_single_feed_sql("product")
LOAD_CUSTOMER = _build_single_feed_sql("shop_customer")
LOAD_RENTAL = _build_single_feed_sql("rental")

_FEED_SIZES = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, (SELECT count(*) FROM records WHERE feed = '{feed}') AS sent,
        (SELECT count(*) FROM valid_{feed}) AS valid, (SELECT count(*) FROM first_{feed}) AS tried,
        (SELECT count(*) FROM new_{feed}) AS inserted, (SELECT count(*) FROM {feed}) AS kept"""
    for feed in _KEYS
)

LOAD_OPERATIONAL = f"""
WITH RECURSIVE {_build_inserts_sql(parents_load_too=True)}
SELECT feed, sent AS records, inserted, valid - tried AS skipped,
    sent - valid + tried - inserted AS rejected, kept + inserted AS rows_after
FROM ({_FEED_SIZES})"""

_TABLES_AFTER_LOAD = ", ".join(
    f"all_{feed} AS (FROM {feed} UNION ALL BY NAME FROM new_{feed})" for feed in _KEYS
)

FILES_TO_REPORTS = f"""
WITH RECURSIVE {_build_inserts_sql(parents_load_too=True)}, {_TABLES_AFTER_LOAD},
takings (day, stream, amount) AS (
    SELECT order_date, IF(goat_code IS NULL, 'product', 'goat'),
        quantity * unit_price::DECIMAL(24, 2)
    FROM all_order_line JOIN all_order_header USING (order_code)
    SEMI JOIN all_shop_customer USING (customer_code)
    WHERE status <> 'cancelled' AND order_date {IN_CALENDAR}
    UNION ALL SELECT rental_date, 'rental', rental_price
    FROM all_rental JOIN all_goat USING (goat_code) SEMI JOIN all_breed USING (breed_code)
    SEMI JOIN all_shop_customer USING (customer_code)
    WHERE status <> 'cancelled' AND rental_date {IN_CALENDAR} AND return_date {IN_CALENDAR}
)
{reports.TAKINGS_BY_MONTH}"""

STAGE_CSV = f"""
WITH {RECORDS} SELECT record_id, feed, f IS NOT NULL AS well_formed, f AS fields FROM records"""

_LOADED_ORDERS = """
SELECT * EXCLUDE (row_id) FROM first_new_orders SEMI JOIN shop_customer USING (customer_code)"""

LOAD_ORDER_HEADER = f"WITH {VALID_MESSAGES} {_LOADED_ORDERS}"

LOAD_ORDER_LINE = f"""
WITH {VALID_MESSAGES}, known_orders AS (FROM order_header UNION ALL BY NAME {_LOADED_ORDERS})
SELECT * EXCLUDE (row_id) FROM first_new_lines SEMI JOIN known_orders USING (order_code)
WHERE goat_code IN (SELECT goat_code FROM goat)
    OR product_code IN (SELECT product_code FROM product)"""

MERGE_ORDER_STATUS = f"""
WITH {VALID_MESSAGES}
SELECT kept.* EXCLUDE (loaded_on) REPLACE (coalesce(sent.status, kept.status) AS status),
    IF(sent.status <> kept.status, 'updated', 'unchanged') AS action
FROM order_header AS kept LEFT JOIN latest_orders AS sent USING (order_code)
UNION ALL SELECT * EXCLUDE (row_id, sent_at), 'inserted'
FROM latest_orders ANTI JOIN order_header USING (order_code)
SEMI JOIN shop_customer USING (customer_code)"""

DIM_DATE = """
WITH years (number) AS (
    VALUES (2021), (2026)
    UNION SELECT year(order_date) FROM order_header
    UNION SELECT year(unnest([rental_date, return_date])) FROM rental
),
days AS (
    SELECT unnest(range(make_date(min(number), 1, 1), make_date(max(number) + 1, 1, 1),
                        INTERVAL 1 DAY))::DATE AS full_date
    FROM years
)
SELECT strftime(full_date, '%Y%m%d')::INT AS date_key, full_date,
    isodow(full_date)::SMALLINT AS day_of_week, rpad(dayname(full_date), 9, ' ') AS day_name,
    day(full_date)::SMALLINT AS day_of_month, month(full_date)::SMALLINT AS month_num,
    rpad(monthname(full_date), 9, ' ') AS month_name, quarter(full_date)::SMALLINT AS quarter,
    year(full_date)::SMALLINT AS year, day_name LIKE 'S%' AS is_weekend
FROM days"""

DIM_BREED = "SELECT * EXCLUDE (description) FROM breed"

DIM_CUSTOMER = f"""
WITH {WAREHOUSE}
SELECT customer_code, email, first_name, last_name, city, registration_date FROM accounts"""

DIM_PRODUCT_CATEGORY = f"WITH {WAREHOUSE} FROM categories"

DIM_PRODUCT = """
SELECT * EXCLUDE (description) FROM product SEMI JOIN product_category USING (category_code)"""

FACT_SALES = f"""
WITH {WAREHOUSE}
SELECT order_line_code, order_code, strftime(order_date, '%Y%m%d')::INT AS date_key, customer_code,
    catalogue.product_code, herd.goat_code, kind AS line_type, quantity, unit_price,
    TRY_CAST(amount AS DECIMAL(12, 2)) AS line_total, payment_method, status AS order_status
FROM sale_facts LEFT JOIN catalogue USING (product_code) LEFT JOIN herd USING (goat_code)"""

FACT_RENTAL = f"""
WITH {WAREHOUSE}
SELECT rental_code, strftime(rental_date, '%Y%m%d')::INT AS start_date_key,
    strftime(return_date, '%Y%m%d')::INT AS end_date_key, customer_code, goat_code, event_type,
    date_diff('day', rental_date - 1, return_date)::INT AS rental_days, rental_price,
    status AS rental_status
FROM rental_facts"""

_WEIGHT = f"({ratio('1', 'sharing', places=4)})::DECIMAL(5, 4)"

BRIDGE_ORDER_GOAT = f"""
WITH {WAREHOUSE}, goat_lines AS (FROM order_line SEMI JOIN herd USING (goat_code))
SELECT order_code, goat_code, {_WEIGHT} AS weight_factor
FROM goat_lines JOIN (SELECT order_code, count(*) AS sharing FROM goat_lines GROUP BY ALL)
USING (order_code)"""

DIM_GOAT_BACKFILL = f"""
WITH {GOAT_HISTORY}
SELECT goat_code, version, * EXCLUDE (goat_code, version, taken_at), valid_to IS NULL AS is_current
FROM goat_history"""

_FIXED_DIMENSION_SIZES = """
    SELECT 'dim_date' AS tbl, DATE '2027-01-01' - DATE '2021-01-01' AS "rows"
    UNION ALL SELECT 'dim_breed', count(*) FROM breed
    UNION ALL SELECT 'dim_customer', count(*) FROM accounts
    UNION ALL SELECT 'dim_product_cat', count(*) FROM categories
    UNION ALL SELECT 'dim_product', count(*) FROM catalogue"""

BUILD_WAREHOUSE = f"""
WITH {WAREHOUSE} {_FIXED_DIMENSION_SIZES}
UNION ALL SELECT 'dim_goat', count(*) FROM herd
UNION ALL SELECT 'bridge_order_goat', count(*) FROM order_line JOIN herd USING (goat_code)
UNION ALL SELECT 'fact_sales', count(*) FROM sale_facts
UNION ALL SELECT 'fact_rental', count(*) FROM rental_facts"""

PUBLISH_REPORTS = " UNION ALL ".join(
    f"""
SELECT '{name}' AS report, count(*) AS row_count, {money(f"sum({column})")} AS control_total
FROM ({statement})"""
    for name, statement, column in (
        ("available_inventory", reports.AVAILABLE_INVENTORY, "0"),
        ("customer_spend", reports.CUSTOMER_SPEND, "grand_total"),
        ("monthly_revenue", reports.MONTHLY_REVENUE, "total_revenue"),
        ("rental_utilisation", reports.RENTAL_UTILISATION, "total_rental_revenue"),
        ("category_sales", reports.CATEGORY_SALES, "revenue"),
        ("sales_rollup", reports.SALES_ROLLUP, "revenue"),
        ("rental_seasonality", reports.RENTAL_SEASONALITY, "revenue"),
        ("breed_performance", reports.BREED_PERFORMANCE, "total_revenue"),
        ("customer_lifetime_value", reports.CUSTOMER_LIFETIME_VALUE, "lifetime_value"),
        ("category_revenue_share", reports.CATEGORY_REVENUE_SHARE, "revenue"),
    )
)


def _build_two_runs_sql(as_of: str, *, require_breed: bool) -> str:
    """Build CTEs for goat versions, facts and bridge rows after runs on `as_of` and 2026-06-30."""
    breed_filter = "SEMI JOIN breed USING (breed_code)" if require_breed else ""
    return f"""{WAREHOUSE},
first_versions AS (
    SELECT *, DATE '{as_of}' AS valid_from, 1 AS run FROM ({goats_as_of(as_of)}) {breed_filter}
),
surviving AS (
    FROM first_versions AS was ANTI JOIN goat AS now ON was.goat_code = now.goat_code
        AND (was.health_status, was.available) <> (now.health_status, now.available)
),
second_versions AS (
    SELECT *, DATE '2026-06-30' AS valid_from, 2 AS run
    FROM goat ANTI JOIN surviving USING (goat_code) {breed_filter}
),
versions AS (
    SELECT *, NULL::DATE AS valid_to FROM (FROM surviving UNION ALL FROM second_versions)
    UNION ALL SELECT *, DATE '2026-06-29' FROM first_versions ANTI JOIN surviving USING (goat_code)
),
current_in_run AS (
    SELECT 1 AS run, goat_code, valid_from FROM first_versions
    UNION ALL SELECT 2, goat_code, valid_from FROM versions WHERE valid_to IS NULL
),
loaded_sales AS (
    FROM (SELECT *, IF(greatest(loaded_on, order_loaded_on) <= '{as_of}', 1, 2) AS run
          FROM sale_facts)
    LEFT JOIN current_in_run USING (run, goat_code)
),
loaded_rentals AS (
    SELECT DISTINCT ON (rental_code) * FROM dated_rentals JOIN current_in_run USING (goat_code)
    WHERE run = 2 OR loaded_on <= '{as_of}' ORDER BY run
),
loaded_bridge AS (
    FROM order_line JOIN current_in_run USING (goat_code) WHERE run = 2 OR loaded_on <= '{as_of}'
    QUALIFY run = min(run) OVER (PARTITION BY order_code, goat_code, valid_from)
)"""


DIM_GOAT_MERGE = f"""
WITH {_build_two_runs_sql("2025-12-31", require_breed=True)}
SELECT * EXCLUDE (run), valid_to IS NULL AS is_current FROM versions"""

REFRESH_WAREHOUSE = f"""
WITH {_build_two_runs_sql("2024-12-31", require_breed=True)},
runs (number) AS (VALUES (1), (2), (3))
SELECT number AS run, sizes.* FROM runs, LATERAL ({_FIXED_DIMENSION_SIZES}
    UNION ALL SELECT 'dim_goat', (SELECT count(*) FROM versions WHERE run <= number)
    UNION ALL SELECT 'bridge_order_goat', (SELECT count(*) FROM loaded_bridge WHERE run <= number)
    UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM loaded_sales WHERE run <= number)
    UNION ALL SELECT 'fact_rental', (SELECT count(*) FROM loaded_rentals WHERE run <= number)
) AS sizes"""

REFRESH_WAREHOUSE_RESTART = f"""
WITH {_build_two_runs_sql("2024-12-31", require_breed=True)},
facts AS (FROM loaded_sales UNION ALL BY NAME FROM loaded_rentals)
SELECT goat_code, valid_from, valid_to, count(order_line_code) AS sales_lines,
    count(rental_code) AS rentals
FROM versions LEFT JOIN facts USING (goat_code, valid_from) GROUP BY ALL"""

FACT_SALES_INCREMENTAL = f"""
WITH {_build_two_runs_sql("2024-12-31", require_breed=False)}
SELECT order_line_code, run AS loaded_in_run, strftime(order_date, '%Y%m%d')::INT AS date_key,
    TRY_CAST(amount AS DECIMAL(12, 2)) AS line_total, goat_code, valid_from AS goat_valid_from
FROM loaded_sales"""

BRIDGE_ORDER_GOAT_INCREMENTAL = f"""
WITH {_build_two_runs_sql("2024-12-31", require_breed=False)}
SELECT order_code, goat_code, valid_from AS goat_valid_from, run AS added_in_run,
    {_WEIGHT} AS weight_factor
FROM loaded_bridge
JOIN (SELECT order_code, run, count(*) AS sharing FROM loaded_bridge GROUP BY ALL)
USING (order_code, run)"""

BRIDGE_WEIGHT_AUDIT = f"""
SELECT order_code, count(*) AS bridge_rows, sum(weight_factor) AS weight_total
FROM ({BRIDGE_ORDER_GOAT_INCREMENTAL})
GROUP BY 1 HAVING abs(weight_total - 1) * 20000 > bridge_rows"""

ASSIGN_SURROGATE_KEYS = """
SELECT order_line_code, IF(year(loaded_on) < 2025, 1, 2) AS first_batch FROM order_line"""

_STORED_SIZES = " UNION ALL ".join(
    f"SELECT '{label}' AS tbl, count(*) AS size FROM {table}"
    for label, table in zip(
        "breed goat product_cat product customer order_header order_line rental".split(),
        _KEYS,
    )
)

RESET_LAYERS = f"""
WITH sizes AS (
    SELECT *, 'operational' AS layer FROM ({_STORED_SIZES})
    UNION ALL SELECT tbl, 0, 'warehouse' FROM ({BUILD_WAREHOUSE})
)
SELECT 1 AS step, tbl, layer, size AS "rows" FROM sizes
UNION ALL SELECT 2, tbl, layer, 0 FROM sizes"""

RESTATE_FACT_SALES = f"""
WITH {VALID_MESSAGES}
SELECT order_line_code, order_code, date_key, line_total, facts.order_status AS status_before,
    coalesce(status, status_before) AS order_status,
    coalesce(CASE WHEN status = status_before THEN 0 WHEN status = 'cancelled' THEN -line_total
                  WHEN status <> 'cancelled' AND status_before = 'cancelled' THEN line_total
             END, 0)::DECIMAL(12, 2) AS revenue_change
FROM ({FACT_SALES}) AS facts LEFT JOIN latest_orders USING (order_code)"""

ERASE_DORMANT_CUSTOMERS = rf"""
WITH {WAREHOUSE},
judged AS (
    SELECT *, greatest(
        registration_date,
        (SELECT max(order_date) FROM order_header WHERE customer_code = c.customer_code),
        (SELECT max(greatest(rental_date, return_date)) FROM rental
         WHERE customer_code = c.customer_code)
    ) AS last_active FROM accounts AS c
)
SELECT customer_code, last_active, last_active < '2023-07-01' AS erased,
    IF(erased, customer_code || '@erased.invalid', email) AS email,
    IF(erased, '', first_name) AS first_name, IF(erased, '', last_name) AS last_name,
    IF(erased, NULL, phone) AS phone, IF(erased, NULL, address) AS address,
    IF(erased, NULL, city) AS city,
    (SELECT count(*) FROM csv_record
     WHERE last_active < '2023-07-01' AND feed = 'shop_customer' AND line_no <> 1 AND (
        starts_with(raw_text, '"' || replace(customer_code, '"', '""') || '",')
        OR starts_with(raw_text, customer_code || ',')
            AND regexp_full_match(customer_code, '[^,"\r\n]+'))) AS records_removed
FROM judged"""

_GOAT_CHANGES = ", ".join(
    f"IF(was.{name} IS DISTINCT FROM now.{name}, '{name}', NULL)"
    for name in "available birth_date breed_code color gender health_status name".split()
)

# Skip insert-only dimensions: both warehouses load the same rows, so they cannot differ.
DIFF_WAREHOUSES = f"""
WITH {_build_two_runs_sql("2024-12-31", require_breed=True)},
old_goats AS (
    SELECT order_code, list_sort(list((goat_code, {_WEIGHT}))) AS goats
    FROM (SELECT *, count(*) OVER (PARTITION BY order_code, run) AS sharing FROM loaded_bridge)
    GROUP BY 1
),
new_goats AS (
    SELECT order_code, list_sort(list((goat_code, weight_factor))) AS goats
    FROM ({BRIDGE_ORDER_GOAT}) GROUP BY 1
),
paired (tbl, old_code, new_code, columns) AS (
    SELECT 'dim_goat', was.goat_code, now.goat_code, [{_GOAT_CHANGES}]
    FROM (FROM versions WHERE valid_to IS NULL) AS was FULL JOIN herd AS now USING (goat_code)
    UNION ALL SELECT 'bridge_order_goat', was.order_code, now.order_code,
        [IF(was.goats <> now.goats, 'goats', NULL)]
    FROM old_goats AS was FULL JOIN new_goats AS now USING (order_code)
    UNION ALL SELECT 'fact_sales', order_line_code, order_line_code,
        [IF((valid_from IS NULL) <> (herd.goat_code IS NULL), 'goat_code', NULL)]
    FROM loaded_sales LEFT JOIN herd USING (goat_code)
    UNION ALL SELECT 'fact_rental', was.rental_code, now.rental_code, []
    FROM loaded_rentals AS was FULL JOIN rental_facts AS now USING (rental_code)
)
SELECT tbl, coalesce(old_code, new_code) AS code,
    CASE WHEN old_code IS NULL THEN 'only_new' WHEN new_code IS NULL THEN 'only_old'
         ELSE 'changed' END AS change,
    IF(change = 'changed', [c FOR c IN columns IF c IS NOT NULL], []) AS changed_columns
FROM paired WHERE change <> 'changed' OR len(changed_columns) > 0"""
