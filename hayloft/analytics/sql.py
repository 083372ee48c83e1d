"""DuckDB reference queries that the tests use to verify the exact (non-approximate) analytics."""

from hayloft.model.sql import (
    GOAT_HISTORY,
    TRANSACTIONS,
    VALID_MESSAGES,
    WAREHOUSE,
    goats_as_of,
    money,
    ratio,
)

_DAYS = """
days AS (
    SELECT range::DATE AS full_date FROM range(DATE '2021-01-01', DATE '2027-01-01', INTERVAL 1 DAY)
)"""

REVENUE_TREND = f"""
WITH {TRANSACTIONS}, {_DAYS},
takings (full_date, amount) AS (
    SELECT order_date, amount FROM sold UNION ALL SELECT rental_date, rental_price FROM rented
),
daily AS (
    SELECT full_date, {money("sum(amount)")} AS revenue
    FROM days LEFT JOIN takings USING (full_date) GROUP BY 1
)
SELECT now.full_date, now.revenue,
    sum(was.revenue) FILTER (now.full_date - was.full_date < 28) AS revenue_28d,
    sum(was.revenue) FILTER (year(now.full_date) = year(was.full_date)) AS revenue_ytd,
    sum(was.revenue) FILTER (now.full_date - was.full_date = 364) AS revenue_year_ago
FROM daily AS now JOIN daily AS was ON was.full_date <= now.full_date
GROUP BY ALL"""

MONTHLY_REVENUE_RESTATEMENT = f"""
WITH {TRANSACTIONS},
arrivals AS (
    SELECT strftime(order_date, '%Y-%m') AS month,
        strftime(greatest(loaded_on, order_loaded_on), '%Y-%m') AS known_month,
        count(*) AS lines, sum(amount) AS added_revenue
    FROM sold GROUP BY ALL
)
SELECT *, sum(added_revenue) OVER (PARTITION BY month ORDER BY known_month) AS revenue_so_far,
    sum(added_revenue) OVER (PARTITION BY month) AS final_revenue
FROM arrivals"""

STALE_FACT_REVENUE = f"""
WITH {TRANSACTIONS}, {VALID_MESSAGES},
compared AS (
    SELECT ordered.*, ordered.status <> 'cancelled' AS was_live,
        coalesce(latest_orders.status, ordered.status) <> 'cancelled' AS is_live
    FROM ordered LEFT JOIN latest_orders USING (order_code)
)
SELECT strftime(order_date, '%Y-%m') AS month,
    {money("sum(amount) FILTER (was_live)")} AS loaded_revenue,
    {money("sum(amount) FILTER (is_live)")} AS latest_revenue,
    loaded_revenue - latest_revenue AS overstatement,
    count(DISTINCT order_code) FILTER (was_live > is_live) AS orders_cancelled,
    count(DISTINCT order_code) FILTER (was_live < is_live) AS orders_revived
FROM compared GROUP BY 1"""

DAILY_RENTAL_OCCUPANCY = f"""
WITH {TRANSACTIONS}, {_DAYS}
SELECT full_date, count(rental_code) AS running, count(DISTINCT goat_code) AS goats_out,
    count(*) FILTER (rental_date = full_date) AS starting,
    count(*) FILTER (return_date = full_date) AS ending
FROM days LEFT JOIN rented ON full_date BETWEEN rental_date AND return_date
GROUP BY ALL"""

RENTAL_GOAT_AS_OF = f"""
WITH {GOAT_HISTORY}
SELECT DISTINCT ON (rental_code)
    rental_code, rental.goat_code, rental_date, valid_from, health_status, available
FROM rental LEFT JOIN goat_history
    ON rental.goat_code = goat_history.goat_code AND valid_from <= rental_date
ORDER BY version DESC"""

REVENUE_ON_CLOSED_VERSIONS = f"""
WITH {TRANSACTIONS},
versions AS (
    SELECT goat_code, was.breed_code, goat.name IS NOT NULL
        AND (was.health_status <> goat.health_status OR was.available <> goat.available) AS closed
    FROM ({goats_as_of("2024-12-31")}) AS was LEFT JOIN goat USING (goat_code)
),
takings AS (
    SELECT goat_code, amount FROM sold WHERE year(loaded_on) < 2025 AND year(order_loaded_on) < 2025
    UNION ALL SELECT goat_code, rental_price FROM rented WHERE year(loaded_on) < 2025
)
SELECT breed_code, count(DISTINCT goat_code) AS goats,
    count(DISTINCT goat_code) FILTER (closed) AS closed_goats,
    {money("sum(amount) FILTER (NOT closed)")} AS kept_revenue,
    {money("sum(amount) FILTER (closed)")} AS lost_revenue
FROM versions LEFT JOIN takings USING (goat_code) GROUP BY 1"""

BRIDGE_WEIGHTED_REVENUE = f"""
WITH {WAREHOUSE},
baskets AS (
    SELECT order_code, ({ratio("1", "count(breed_code)", places=4)})::DECIMAL(5, 4) AS weight,
        coalesce(sum(amount) FILTER (kind = 'product'), 0)::DECIMAL(30, 2) AS supplies
    FROM sold LEFT JOIN herd USING (goat_code) GROUP BY 1
)
SELECT breed_code, breed_name, count(DISTINCT order_code) AS orders, sum(weight) AS weight_total,
    sum(weight * supplies) AS allocated_supplies
FROM sold JOIN herd USING (goat_code) JOIN baskets USING (order_code) GROUP BY ALL"""

TOP_PRODUCTS_PER_CATEGORY = f"""
WITH {TRANSACTIONS},
yearly AS (
    SELECT year(order_date)::INT AS year, category_code, product_code, product_name,
        sum(quantity)::BIGINT AS units_sold, sum(amount) AS revenue
    FROM sold JOIN product USING (product_code) GROUP BY ALL
)
SELECT year, category_code,
    (row_number() OVER (PARTITION BY year, category_code ORDER BY -revenue, product_code))::INT
        AS place,
    product_code, product_name, units_sold, revenue
FROM yearly QUALIFY place <= 5"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH {TRANSACTIONS},
entries AS (
    SELECT *, count(*) OVER (PARTITION BY product_code) AS baskets
    FROM (SELECT DISTINCT order_code, product_code FROM sold WHERE product_code IS NOT NULL)
),
pairs AS (
    SELECT a.product_code AS product_a, b.product_code AS product_b, count(*) AS together,
        a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM entries AS a JOIN entries AS b USING (order_code) WHERE a.product_code < b.product_code
    GROUP BY ALL HAVING together >= 3
)
SELECT *, together * (SELECT count(DISTINCT order_code) FROM entries) / (baskets_a * baskets_b)
    AS lift
FROM pairs"""

# Transitive closure: pairs each category with itself and all of its ancestor codes.
_ANCESTRY = """
ancestry (category_code, ancestor) AS (
    SELECT category_code, category_code FROM product_category
    UNION SELECT ancestry.category_code, parent_category_code
    FROM ancestry JOIN product_category ON product_category.category_code = ancestor
    WHERE parent_category_code IS NOT NULL
)"""

CATEGORY_PATHS = f"""
WITH RECURSIVE {_ANCESTRY},
descent (category_code, root_code, depth, path) AS (
    SELECT category_code, category_code, 0, [category_name]
    FROM product_category WHERE parent_category_code IS NULL
    UNION ALL SELECT child.category_code, root_code, depth + 1, list_append(path, category_name)
    FROM descent JOIN product_category AS child ON parent_category_code = descent.category_code
),
orphans AS (
    SELECT category_code FROM ancestry
    WHERE ancestor NOT IN (SELECT category_code FROM product_category)
)
SELECT category_code,
    CASE WHEN depth IS NOT NULL THEN 'rooted' WHEN category_code IN (FROM orphans) THEN 'orphan'
        ELSE 'loop' END AS state,
    root_code, depth, path
FROM product_category LEFT JOIN descent USING (category_code)"""

CATEGORY_SUBTREE_REVENUE = f"""
WITH RECURSIVE {_ANCESTRY}, {TRANSACTIONS},
own AS (
    SELECT category_code, sum(amount) AS amount FROM sold JOIN product USING (product_code)
    GROUP BY ALL
),
members AS (FROM ancestry LEFT JOIN own USING (category_code))
SELECT ancestor AS category_code, category_name, count(*) AS subtree_size,
    {money("sum(amount) FILTER (members.category_code = ancestor)")} AS own_revenue,
    {money("sum(amount)")} AS subtree_revenue
FROM members JOIN product_category ON product_category.category_code = ancestor
GROUP BY 1, 2"""

CUSTOMER_COHORT_RETENTION = f"""
WITH {TRANSACTIONS},
cohorts AS (
    SELECT customer_code, year(registration_date)::INT AS cohort_year,
        count(*) OVER (PARTITION BY year(registration_date)) AS cohort_size
    FROM shop_customer
),
activity (customer_code, day, amount) AS (
    SELECT customer_code, order_date, amount FROM sold
    UNION ALL SELECT customer_code, rental_date, rental_price FROM rented
)
SELECT cohort_year, year(day)::INT AS activity_year, cohort_size,
    count(DISTINCT customer_code) AS active_customers, sum(amount) AS revenue,
    ({ratio("100 * active_customers", "cohort_size")})::DECIMAL(5, 2) AS retention_pct
FROM activity JOIN cohorts USING (customer_code) GROUP BY 1, 2, 3"""

CITY_SALES_CUBE = f"""
WITH {WAREHOUSE},
placed AS (
    SELECT *, dayname(order_date) LIKE 'S%' AS is_weekend
    FROM sale_facts JOIN accounts USING (customer_code) WHERE status <> 'cancelled'
)
SELECT grouping(city, payment_method, is_weekend)::INT AS level, city, payment_method, is_weekend,
    count(DISTINCT order_code) AS orders, count(DISTINCT customer_code) AS customers,
    sum(amount) AS revenue
FROM placed GROUP BY CUBE (city, payment_method, is_weekend) HAVING count(*) > 0"""

CUSTOMER_IDENTITY_GROUPS = """
WITH RECURSIVE contacts (customer_code, contact) AS (
    SELECT customer_code, 'email ' || translate(trim(email, ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM shop_customer WHERE trim(email, ' ') <> ''
    UNION ALL SELECT customer_code, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM shop_customer WHERE length(digits) >= 7
),
reached (customer_code, origin) AS (
    SELECT customer_code, customer_code FROM shop_customer
    UNION SELECT there.customer_code, origin
    FROM reached JOIN contacts AS here USING (customer_code)
    JOIN contacts AS there USING (contact) WHERE origin < there.customer_code
)
SELECT *, count(*) OVER (PARTITION BY group_code) AS group_size
FROM (SELECT customer_code, min(origin) AS group_code FROM reached GROUP BY ALL)"""
