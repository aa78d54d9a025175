"""DuckDB reference queries for the data quality checks."""

from salesmart.model_sql import AVG_DAYS, NET, ORDERS, STAR_SCHEMA, metric_rows_query
from salesmart.schemas import ORDER_DATABASE

_PUBLISHED_WINDOW_LINES = (
    "(FROM fact WHERE orderdate BETWEEN DATE '1996-11-10' AND DATE '1997-12-27')"
)
_CONTROL_TOTALS = f"""{ORDERS}, sum(quantity)::BIGINT AS quantity, sum(grossrevenue)::DOUBLE AS grossrevenue,
    sum(discountamount)::DOUBLE AS discountamount, sum(netrevenue)::DOUBLE AS netrevenue, {AVG_DAYS}"""

TABLE_ROW_COUNTS = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in ORDER_DATABASE
)

COLUMN_PROFILE = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {ordinal} AS ordinal, '{column}' AS column_name,
               replace(replace(lower(typeof(min({column}))), 'varchar', 'string'), 'integer', 'int') AS data_type,
               true AS declared_nullable, count(*) AS row_count, count(*) - count({column}) AS null_count
        FROM {table}"""
    for table, schema in ORDER_DATABASE.items()
    for ordinal, column in enumerate(schema.names, 1)
)

INTEGRITY_AUDIT = """
SELECT 'line_without_order' AS check_name, count(*) AS checked_rows, count(*) - count(h.order_id) AS failed_rows
FROM order_details d LEFT JOIN order_headers h ON h.order_id = d.order_id
UNION ALL SELECT 'line_without_product', count(*), count(*) - count(p.product_id)
FROM order_details d LEFT JOIN products p ON p.product_id = d.product_id
UNION ALL SELECT 'repeated_line', count(*), count(*) - count(DISTINCT d) FROM order_details d
UNION ALL SELECT 'repeated_order_product', count(*), count(*) - count(DISTINCT (order_id, product_id))
FROM order_details
UNION ALL SELECT 'order_without_lines', count(*),
                 count(*) FILTER (order_id NOT IN (SELECT order_id FROM order_details))
FROM order_headers
UNION ALL SELECT 'order_without_customer', count(*), count(*) - count(c.customer_id)
FROM order_headers h LEFT JOIN customers c ON c.customer_id = h.customer_id
UNION ALL SELECT 'order_without_employee', count(*), count(*) - count(e.employee_id)
FROM order_headers h LEFT JOIN employees e ON e.employee_id = h.employee_id
UNION ALL SELECT 'order_without_shipper', count(*), count(*) - count(shipper_id)
FROM order_headers LEFT JOIN shippers ON shipper_id = ship_via
UNION ALL SELECT 'shipped_before_ordered', count(*), count(*) FILTER (shipped_date < order_date)
FROM order_headers
UNION ALL SELECT 'product_without_category', count(*), count(*) - count(c.category_id)
FROM products p LEFT JOIN categories c ON c.category_id = p.category_id
UNION ALL SELECT 'product_without_supplier', count(*), count(*) - count(s.supplier_id)
FROM products p LEFT JOIN suppliers s ON s.supplier_id = p.supplier_id
"""

COVERAGE_GAPS = STAR_SCHEMA + "\nUNION ALL ".join(
    f"""SELECT '{report}' AS report, count(*) FILTER (label IS NULL) AS dropped_lines,
               count(DISTINCT orderid) FILTER (label IS NULL) AS affected_orders,
               coalesce(sum(netrevenue) FILTER (label IS NULL), 0)::DOUBLE AS dropped_netrevenue,
               coalesce(sum(netrevenue) FILTER (label IS NOT NULL), 0)::DOUBLE AS shown_netrevenue
        FROM (SELECT *, {label} AS label FROM selected)"""
    for report, label in {
        "geo": "country || city",
        "shipper": "shippingcompany",
        "category": "categoryname",
        "product": "productname",
        "title": "title",
        "employee": "employeename",
    }.items()
)

CONTROL_TOTALS = f"{STAR_SCHEMA} SELECT {_CONTROL_TOTALS} FROM fact"
WINDOW_CONTROL_TOTALS = (
    f"{STAR_SCHEMA} SELECT {_CONTROL_TOTALS} FROM {_PUBLISHED_WINDOW_LINES}"
)

PUBLISHED_KPI_CHECK = f"""{STAR_SCHEMA}
SELECT metric, value AS actual, expected::DOUBLE AS expected, allowed::DOUBLE AS allowed,
       coalesce(abs(value - expected) <= allowed, false) AS passed
FROM ({metric_rows_query(_PUBLISHED_WINDOW_LINES)})
JOIN (VALUES ('grossrevenue', 774400, 50), ('discountamount', 51700, 50), ('netrevenue', 722600, 50),
             ('orders', 474, 0), ('quantity', 30300, 50), ('avg_days', 8.39, 0.005))
     figures(metric, expected, allowed) USING (metric)
"""

KPI_RECONCILIATION = f"""{STAR_SCHEMA}
SELECT metric, loaded.value AS loaded_value, source.value AS source_value,
       loaded.value IS NOT DISTINCT FROM source.value AS matches
FROM ({metric_rows_query("fact")}) loaded JOIN ({metric_rows_query("changed_fact")}) source USING (metric)
"""

MONTHLY_RECONCILIATION = f"""{STAR_SCHEMA}
SELECT month, metric, coalesce(loaded.value, CASE metric WHEN 'orders' THEN 0 END) AS loaded_value,
       coalesce(source.value, CASE metric WHEN 'orders' THEN 0 END) AS source_value,
       loaded_value IS NOT DISTINCT FROM source_value AS matches
FROM ({metric_rows_query("fact", month=True)}) loaded
FULL JOIN ({metric_rows_query("changed_fact", month=True)}) source USING (month, metric)
WHERE month IS NOT NULL
"""

_COMPARED_COLUMNS = """orderdate shippeddate companyname contactname contacttitle city country lastname employeename
    title hiredate employeecity shippingcompany daystoship""".split()
_CHANGED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN a.{name} IS DISTINCT FROM b.{name} THEN '{name}' END"
    for name in _COMPARED_COLUMNS
)
_LINE_COUNT_SELECT = (
    f"SELECT orderid, productid, {', '.join(_COMPARED_COLUMNS)}, count(*) AS lines"
)

FACT_DIFFERENCES = f"""{STAR_SCHEMA}
FROM (SELECT orderid, productid,
             CASE WHEN a.lines IS NULL THEN 'added' WHEN b.lines IS NULL THEN 'removed' ELSE 'changed' END
                 AS difference,
             coalesce(a.lines, 0) AS old_lines, coalesce(b.lines, 0) AS new_lines,
             CASE difference WHEN 'changed' THEN concat_ws(',', {_CHANGED_COLUMN_EXPRS}) END AS changed_columns
      FROM ({_LINE_COUNT_SELECT} FROM fact GROUP BY ALL) a
      FULL JOIN ({_LINE_COUNT_SELECT} FROM changed_fact GROUP BY ALL) b USING (orderid, productid))
WHERE changed_columns IS DISTINCT FROM ''
"""

LINE_OUTCOMES = f"""{STAR_SCHEMA}
SELECT orderid, productid, unitprice, quantity, discount_pct,
       CASE WHEN order_id IS NULL THEN 'no_order'
            WHEN netrevenue IS NULL OR order_date IS NULL THEN 'missing_value'
            WHEN unitprice < 0 THEN 'negative_price'
            WHEN discount_pct < 0 OR discount_pct > 1 THEN 'bad_discount'
            WHEN shipped_date < order_date THEN 'shipped_before_ordered'
            ELSE 'accepted' END AS outcome
FROM priced LEFT JOIN order_headers ON order_id = orderid
"""

DUPLICATE_GROUPS = """
WITH RECURSIVE tidy AS (
    SELECT customer_id, nullif(lower(trim(regexp_replace(COLUMNS(* EXCLUDE (customer_id)), ' +', ' ', 'g'), ' ')), '')
    FROM customers
),
links AS (
    SELECT a.customer_id AS one, b.customer_id AS other FROM tidy a JOIN tidy b USING (company_name, country)
    UNION SELECT a.customer_id, b.customer_id FROM tidy a JOIN tidy b USING (contact_name, city)
),
reach(customer_id, member) AS (
    SELECT customer_id, customer_id FROM customers
    UNION SELECT customer_id, other FROM reach JOIN links ON one = member
)
SELECT customer_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY customer_id
"""

MERGED_CUSTOMER_REVENUE = f"""{STAR_SCHEMA}
SELECT *, netrevenue / nullif(orders, 0) AS revenue_per_order
FROM (SELECT c.customer_id, c.company_name AS companyname, c.country, group_size AS accounts, {ORDERS}, {NET}
      FROM ({DUPLICATE_GROUPS}) account
      JOIN customers c ON c.customer_id = group_id
      LEFT JOIN keyed_lines l ON l.customer_id = account.customer_id
      GROUP BY 1, 2, 3, 4)
"""

ORDER_ANOMALIES = """
WITH placed AS (
    SELECT country, order_date AS order_day, count(*) AS orders
    FROM order_headers JOIN customers USING (customer_id)
    WHERE country IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_day
    FROM order_headers
),
daily AS (
    SELECT country, order_day, coalesce(orders, 0) AS orders
    FROM (SELECT DISTINCT country FROM placed) CROSS JOIN calendar LEFT JOIN placed USING (country, order_day)
),
compared AS (
    SELECT d.country, d.order_day, d.orders, median(h.orders::DOUBLE) AS expected, mad(h.orders::DOUBLE) AS mad
    FROM daily d CROSS JOIN range(1, 9) back(weeks)
    JOIN daily h ON h.country = d.country AND h.order_day = d.order_day - 7 * weeks::INT
    GROUP BY ALL HAVING count(*) = 8
)
SELECT * EXCLUDE (mad), greatest(1, sqrt(expected), 1.4826 * mad) AS spread,
       (orders - expected) / spread AS score, abs(score) > 4 AS anomaly
FROM compared
"""

FEED_AUDIT = " UNION ALL ".join(
    f"""
SELECT '{feed}' AS feed, timezone('UTC', received_at)::DATE AS received_day, sum(copies)::BIGINT AS deliveries,
       count(*) AS changes, count(*) FILTER (is_overtaken) AS overtaken,
       count(*) FILTER (change_op = 'I' AND existed) AS inserts_of_existing,
       count(*) FILTER (change_op = 'U' AND NOT existed) AS updates_of_missing,
       count(*) FILTER (change_op = 'D' AND NOT existed) AS deletes_of_missing,
       max(epoch_us(received_at) - epoch_us(changed_at)) / 1e6 AS max_lag_seconds
FROM (SELECT *, EXISTS (FROM {change_table} other WHERE other.{key} = own.{key} AND other.changed_at > own.changed_at
                                               AND other.received_at < own.received_at) AS is_overtaken,
             coalesce(lag(change_op) OVER (PARTITION BY {key} ORDER BY changed_at, change_id) <> 'D',
                      {key} IN (SELECT {key} FROM {target_table})) AS existed
      FROM (SELECT {key}, change_id, change_op, changed_at, received_at, count(*) AS copies
            FROM {change_table} GROUP BY ALL) own)
GROUP BY 2"""
    for feed, change_table, target_table, key in [
        ("orders", "order_changes", "order_headers", "order_id"),
        ("products", "product_changes", "products", "product_id"),
    ]
)
