"""DuckDB reference queries that the tests use to verify each streaming job's final result."""

from hayloft.model.operational import TABLES
from hayloft.model.sql import (
    GOAT_HISTORY,
    IN_CALENDAR,
    TRANSACTIONS,
    VALID_MESSAGES,
    VALID_RECORDS,
    money,
)

STAGED_DELIVERIES = f"""
WITH {VALID_RECORDS},
passed AS ({" UNION ALL ".join(f"SELECT record_id FROM valid_{spec.name}" for spec in TABLES)})
SELECT delivered_on, feed, file_name, count(*) AS records, count(*) - count(f) AS malformed,
    count(f) - count(passed.record_id) AS invalid, count(passed.record_id) AS valid
FROM records LEFT JOIN passed USING (record_id) GROUP BY ALL"""

LOADED_ORDER_LINES = f"""
WITH {VALID_MESSAGES} SELECT order_line_code, * EXCLUDE (order_line_code) FROM first_new_lines"""

SALES_FACTS = f"""
WITH {VALID_MESSAGES}, known_orders AS (FROM order_header UNION ALL BY NAME FROM first_new_orders)
SELECT order_line_code, order_code, strftime(order_date, '%Y%m%d')::INT AS date_key, customer_code,
    IF(goat_code IS NULL, 'product', 'goat') AS line_type,
    coalesce(goat_code, product_code) AS item_code, quantity, line_total, status AS order_status
FROM first_new_lines JOIN known_orders USING (order_code)
SEMI JOIN shop_customer USING (customer_code)
WHERE order_date {IN_CALENDAR}"""

DAILY_REVENUE = f"""
WITH {TRANSACTIONS}
SELECT order_date AS revenue_date, kind AS source, count(*) AS transactions, sum(amount) AS revenue
FROM sold GROUP BY ALL
UNION ALL SELECT rental_date, 'rental', count(*), sum(rental_price) FROM rented GROUP BY 1"""

CURRENT_GOAT_VERSIONS = f"""
WITH {GOAT_HISTORY}
SELECT goat_code, name, health_status, available, valid_from, version::BIGINT AS versions, last_seen
FROM goat_history
JOIN (SELECT goat_code, max(taken_at)::DATE AS last_seen FROM extracts GROUP BY 1) USING (goat_code)
WHERE valid_to IS NULL"""

ORDER_STATUSES = """
SELECT order_code, last(status ORDER BY sent_at, row_id) AS status, min(sent_at) AS first_sent_at,
    max(sent_at) AS last_sent_at, count(*) AS messages,
    bool_or(status = 'cancelled') AS ever_cancelled
FROM stg_order_header
WHERE order_code IS NOT NULL
    AND status IN ('new', 'processing', 'shipped', 'delivered', 'cancelled')
GROUP BY 1"""

LINES_MATCHED_TO_ORDERS = """
SELECT line.row_id AS line_row_id, header.row_id AS header_row_id, line.order_code,
    line.sent_at AS line_sent_at, header.sent_at AS header_sent_at
FROM stg_order_line AS line LEFT JOIN stg_order_header AS header
    ON line.order_code = header.order_code
    AND abs(epoch_us(line.sent_at) - epoch_us(header.sent_at)) <= 3600000000"""

FEED_HEALTH = f"""
WITH {VALID_MESSAGES}
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS received,
    count(*) - count(line_total) AS invalid, {money("sum(line_total)")} AS valid_amount
FROM stg_order_line LEFT JOIN line_messages USING (row_id, sent_at) GROUP BY 1"""
