"""DuckDB reference queries that compute each streaming job's expected result over its full feed."""

from salesmart.model_sql import KPIS, NET, PERFORMANCE, STAR_SCHEMA, fact_rows_query

APPENDED_FACT = STAR_SCHEMA + "FROM fact"
CURRENT_KPIS = f"{STAR_SCHEMA} SELECT {KPIS} FROM changed_fact"

CATEGORY_PERFORMANCE = f"""{STAR_SCHEMA}
SELECT categoryname, {PERFORMANCE} FROM analysis WHERE categoryname IS NOT NULL GROUP BY categoryname
"""

APPENDED_AND_HELD_LINES = f"""{STAR_SCHEMA},
arrivals AS (
    FROM order_changes WHERE change_op <> 'D' AND order_id NOT IN (SELECT order_id FROM order_headers)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at, change_id) = 1
)
SELECT *, 'known' AS status FROM fact
UNION ALL SELECT * EXCLUDE (customer_id, employee_id, ship_via), 'arrived' FROM ({fact_rows_query("arrivals")})
UNION ALL BY NAME
SELECT * EXCLUDE (grossrevenue, discountamount, netrevenue), 'held' AS status FROM priced
WHERE orderid NOT IN (SELECT order_id FROM order_headers UNION SELECT order_id FROM arrivals)
"""

CURRENT_STOCK = f"""{STAR_SCHEMA}
SELECT category_name AS categoryname, count(*) AS product_count,
       coalesce(sum(units_in_stock), 0)::BIGINT AS unitsinstock,
       coalesce(sum(units_on_order), 0)::BIGINT AS unitsonorder,
       count(*) FILTER (units_in_stock <= 0) AS out_of_stock
FROM changed_products JOIN categories USING (category_id) WHERE category_name IS NOT NULL GROUP BY 1
"""

ORDER_STATES = """
SELECT order_id, change_id AS last_change_id, changed_at, change_op = 'D' AS deleted,
       CASE WHEN NOT deleted THEN COLUMNS('customer_id|employee_id|order_date|shipped_date|ship_via') END,
       count(DISTINCT change_id) OVER (PARTITION BY order_id) AS changes
FROM order_changes
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
"""

HOURLY_INTAKE = f"""{STAR_SCHEMA}
SELECT to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS hour_start, count(DISTINCT change_id) AS entries,
       count(DISTINCT change_id) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS late_entries, {NET}
FROM (SELECT DISTINCT * FROM order_changes WHERE change_op = 'I') LEFT JOIN priced ON orderid = order_id
GROUP BY 1
"""

SHIPPING_STATUS = """
WITH entries AS (
    SELECT order_id, min(changed_at) AS entered_at, entered_at + INTERVAL 240 HOURS AS deadline
    FROM order_changes WHERE change_op = 'I' GROUP BY order_id
)
SELECT order_id, entered_at,
       min(changed_at) FILTER (change_op <> 'D' AND shipped_date IS NOT NULL) AS shipped_at,
       CASE WHEN shipped_at <= deadline THEN 'on_time'
            WHEN shipped_at > deadline THEN 'late'
            WHEN bool_or(change_op = 'D') THEN 'cancelled'
            WHEN (SELECT max(changed_at) FROM order_changes) > deadline THEN 'overdue'
            ELSE 'waiting' END AS status
FROM entries JOIN order_changes USING (order_id) WHERE changed_at >= entered_at
GROUP BY order_id, entered_at, deadline
"""
