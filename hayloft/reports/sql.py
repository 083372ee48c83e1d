"""DuckDB reference queries that the tests use to verify each report."""

from hayloft.model.sql import TRANSACTIONS, WAREHOUSE, money, ratio

AVAILABLE_INVENTORY = f"""
WITH {WAREHOUSE},
aged AS (
    SELECT *, least(birth_date, DATE '2026-06-30') AS a,
        greatest(birth_date, DATE '2026-06-30') AS b,
        (date_diff('month', a, b) - (day(b) < day(a))::INT) * IF(a = birth_date, 1, -1) AS months
    FROM herd WHERE available
)
SELECT goat_code, name, breed_name, size_category, gender, color, health_status,
    printf('%d y %d m', months // 12, months % 12) AS age
FROM aged"""

CUSTOMER_SPEND = f"""
WITH {WAREHOUSE},
spending AS (
    SELECT customer_code, order_code, amount FROM sold
    UNION ALL BY NAME SELECT customer_code, rental_price FROM rented
)
SELECT customer_code, customer_name, email,
    {money("sum(amount)")} AS sales_total, {money("sum(rental_price)")} AS rentals_total,
    sales_total + rentals_total AS grand_total,
    count(DISTINCT order_code) AS orders, count(rental_price) AS rentals
FROM accounts LEFT JOIN spending USING (customer_code)
GROUP BY 1, 2, 3"""

TAKINGS_BY_MONTH = f"""
SELECT strftime(day, '%Y-%m') AS month,
    {money("sum(amount) FILTER (stream = 'goat')")} AS goat_sales,
    {money("sum(amount) FILTER (stream = 'product')")} AS product_sales,
    {money("sum(amount) FILTER (stream = 'rental')")} AS rental_revenue,
    {money("sum(amount)")} AS total_revenue
FROM takings GROUP BY 1"""

MONTHLY_REVENUE = f"""
WITH {TRANSACTIONS},
takings (day, stream, amount) AS (
    SELECT order_date, 'goat', amount FROM sold WHERE goat_code IS NOT NULL
    UNION ALL SELECT order_date, 'product', amount * (product_code IS NOT NULL)::INT FROM sold
    UNION ALL SELECT rental_date, 'rental', rental_price FROM rented
)
{TAKINGS_BY_MONTH}"""

RENTAL_UTILISATION = f"""
WITH {WAREHOUSE}
SELECT goat_code, name, breed_name, count(rental_code) AS times_rented,
    sum(date_diff('day', rental_date - 1, return_date))::BIGINT AS total_days_rented,
    sum(rental_price) AS total_rental_revenue,
    {ratio("total_rental_revenue", "times_rented")} AS avg_rental_price
FROM herd LEFT JOIN rented USING (goat_code)
GROUP BY 1, 2, 3"""

CATEGORY_SALES = f"""
WITH {WAREHOUSE}
SELECT ifnull(parent_category_name, category_name) AS top_category, category_name AS sub_category,
    count(DISTINCT product_code) AS distinct_products, sum(quantity)::BIGINT AS units_sold,
    sum(amount) AS revenue
FROM sold JOIN catalogue USING (product_code)
GROUP BY ALL"""

SALES_ROLLUP = f"""
WITH {WAREHOUSE},
dated AS (
    SELECT *, year(order_date)::SMALLINT AS year, quarter(order_date)::SMALLINT AS quarter
    FROM sale_facts WHERE status <> 'cancelled'
)
SELECT year, quarter, kind AS line_type, count(*) AS transactions,
    sum(quantity)::BIGINT AS units_sold, sum(amount) AS revenue,
    {ratio("revenue", "transactions")} AS avg_transaction
FROM dated GROUP BY ROLLUP (year, quarter, kind)"""

RENTAL_SEASONALITY = f"""
WITH {WAREHOUSE}
SELECT year(rental_date)::SMALLINT AS year, rpad(monthname(rental_date), 9, ' ') AS month_name,
    month(rental_date)::SMALLINT AS month_num, event_type, count(*) AS bookings,
    sum(date_diff('day', rental_date - 1, return_date))::BIGINT AS total_days,
    sum(rental_price) AS revenue, {ratio("revenue", "bookings")} AS avg_price_per_booking
FROM rental_facts WHERE status <> 'cancelled'
GROUP BY 1, 2, 3, 4"""


def _build_combined_facts_sql(key: str, sales_filter: str, *, paired: bool) -> str:
    """Build a full outer join of sales and rentals on `key` if `paired`, otherwise their union."""
    sales = f"(SELECT {key}, order_code, amount FROM sale_facts WHERE {sales_filter})"
    rentals = f"""(SELECT {key}, rental_code, rental_price FROM rental_facts
        WHERE status <> 'cancelled')"""
    if paired:
        return f"FROM {sales} FULL JOIN {rentals} USING ({key})"
    return f"{sales} UNION ALL BY NAME {rentals}"


def _build_per_breed_sql(activity: str) -> str:
    return f"""
WITH {WAREHOUSE}, activity AS ({activity})
SELECT breed_name, size_category, count(DISTINCT order_code) AS goats_sold,
    {money("sum(amount)")} AS sales_revenue, count(DISTINCT rental_code) AS rental_bookings,
    {money("sum(rental_price)")} AS rental_revenue, sales_revenue + rental_revenue AS total_revenue
FROM herd LEFT JOIN activity USING (goat_code)
GROUP BY 1, 2"""


def _build_per_customer_sql(activity: str) -> str:
    return f"""
WITH {WAREHOUSE}, activity AS ({activity})
SELECT customer_code, customer_name, city, year(registration_date)::INT AS cohort_year,
    count(DISTINCT order_code) AS total_orders, {money("sum(amount)")} AS sales_ltv,
    count(DISTINCT rental_code) AS total_rentals, {money("sum(rental_price)")} AS rental_ltv,
    sales_ltv + rental_ltv AS lifetime_value
FROM accounts LEFT JOIN activity USING (customer_code)
GROUP BY 1, 2, 3, 4"""


_LIVE = "status <> 'cancelled'"

BREED_PERFORMANCE = _build_per_breed_sql(
    _build_combined_facts_sql("goat_code", "true", paired=True)
)
BREED_PERFORMANCE_CORRECTED = _build_per_breed_sql(
    _build_combined_facts_sql("goat_code", _LIVE, paired=False)
)
CUSTOMER_LIFETIME_VALUE = _build_per_customer_sql(
    _build_combined_facts_sql("customer_code", _LIVE, paired=True)
)
CUSTOMER_LIFETIME_VALUE_CORRECTED = _build_per_customer_sql(
    _build_combined_facts_sql("customer_code", _LIVE, paired=False)
)

CATEGORY_REVENUE_SHARE = f"""
WITH {WAREHOUSE},
cells AS (
    SELECT year(order_date)::SMALLINT AS year, quarter(order_date)::SMALLINT AS quarter,
        parent_category_name AS top_category, category_name AS sub_category, sum(amount) AS revenue
    FROM sale_facts JOIN catalogue USING (product_code)
    WHERE status <> 'cancelled' AND kind = 'product'
    GROUP BY ALL
),
quarters AS (SELECT year, quarter, sum(revenue) AS total FROM cells GROUP BY ALL)
SELECT cells.*, {ratio("100 * revenue", "total")} AS pct_of_quarter_revenue
FROM cells JOIN quarters USING (year, quarter)"""
