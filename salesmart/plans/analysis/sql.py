"""DuckDB SQL equivalents of the analysis reports."""

from salesmart.model_sql import MONTH, NET, ORDERS, PERFORMANCE, QUANTITY, STAR_SCHEMA

_DATE_ROLES_CTE = f"""{STAR_SCHEMA},
by_role AS (
    SELECT 'order' AS date_role, orderdate AS calendar_date, * FROM fact
    UNION ALL SELECT 'shipped', shippeddate, * FROM fact
    UNION ALL SELECT 'hire', hiredate, * FROM fact
),
calendar AS (
    SELECT date_role, unnest(generate_series(make_date(year(min(calendar_date)), 1, 1),
                                             make_date(year(max(calendar_date)), 12, 31),
                                             INTERVAL 1 DAY))::DATE AS calendar_date
    FROM by_role GROUP BY date_role
)"""

DATE_DIMENSION = f"""{_DATE_ROLES_CTE}
SELECT *, year(calendar_date)::INT AS year, quarter(calendar_date)::INT AS quarter,
       month(calendar_date)::INT AS month, day(calendar_date)::INT AS day
FROM calendar
"""

MEASURES_BY_DATE_ROLE = f"""{_DATE_ROLES_CTE}
SELECT date_role, strftime(calendar_date, '%Y-%m') AS month, {ORDERS}, {QUANTITY}, {NET}
FROM calendar LEFT JOIN by_role USING (date_role, calendar_date) GROUP BY 1, 2
"""

PERIOD_COMPARISON = f"""{STAR_SCHEMA},
monthly AS (
    SELECT categoryname, date_trunc('month', orderdate) AS first_day, coalesce(sum(netrevenue), 0) AS net
    FROM analysis WHERE categoryname IS NOT NULL AND orderdate IS NOT NULL GROUP BY 1, 2
)
SELECT m.categoryname, strftime(m.first_day, '%Y-%m') AS month, m.net::DOUBLE AS netrevenue,
       max(e.net) FILTER (e.first_day = m.first_day - INTERVAL 1 MONTH)::DOUBLE AS previous_month,
       max(e.net) FILTER (e.first_day = m.first_day - INTERVAL 1 YEAR)::DOUBLE AS previous_year,
       sum(e.net) FILTER (year(e.first_day) = year(m.first_day))::DOUBLE AS year_to_date,
       m.net::DOUBLE / nullif(previous_year, 0) AS yearly_ratio
FROM monthly m JOIN monthly e ON e.categoryname = m.categoryname AND e.first_day <= m.first_day
GROUP BY m.categoryname, m.first_day, m.net
"""

EMPLOYEE_RANKING = f"""{STAR_SCHEMA},
ranked AS (
    SELECT *, netrevenue / orders AS revenue_per_order,
           rank() OVER (PARTITION BY first_day ORDER BY orders DESC)::INT AS orders_rank
    FROM (SELECT date_trunc('month', orderdate) AS first_day, employee_id, employeename, title, {ORDERS}, {NET}
          FROM keyed_lines SEMI JOIN employees USING (employee_id) WHERE orderdate IS NOT NULL GROUP BY ALL)
)
SELECT strftime(r.first_day, '%Y-%m') AS month, r.* EXCLUDE (first_day), p.orders_rank AS previous_rank
FROM ranked r LEFT JOIN ranked p ON p.employee_id = r.employee_id AND p.first_day = r.first_day - INTERVAL 1 MONTH
"""

ROLLING_KPIS = f"""{STAR_SCHEMA}
SELECT country, orderdate + later::INT AS as_of_date, {ORDERS}, count(DISTINCT customer_id) AS active_customers, {NET}
FROM keyed_lines, range(30) days(later), today
WHERE country IS NOT NULL AND as_of_date <= today.today GROUP BY 1, 2
"""

_ORDERS_WITH_SHIPPERS = """order_headers JOIN shippers carrier(ship_via, shippingcompany) USING (ship_via)"""

SHIPPING_PERCENTILES = f"""
SELECT shippingcompany, month, orders, shipped_orders, days[(shipped_orders * 50 + 99) // 100] AS p50_days,
       days[(shipped_orders * 90 + 99) // 100] AS p90_days, days[(shipped_orders * 99 + 99) // 100] AS p99_days,
       days[shipped_orders] AS max_days
FROM (SELECT shippingcompany, strftime(order_date, '%Y-%m') AS month, count(*) AS orders,
             count(shipped_date) AS shipped_orders, list_sort(list((shipped_date - order_date)::INT)) AS days
      FROM {_ORDERS_WITH_SHIPPERS} WHERE shippingcompany IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2)
"""

ORDER_BACKLOG = f"""{STAR_SCHEMA},
valued AS (
    SELECT shippingcompany, order_date, least(shipped_date - 1, (FROM today)) AS last_open, net
    FROM {_ORDERS_WITH_SHIPPERS} LEFT JOIN (SELECT orderid, sum(netrevenue) AS net FROM priced GROUP BY 1) ON orderid = order_id
    WHERE shippingcompany IS NOT NULL
)
SELECT shippingcompany, as_of_date, count(*) AS open_orders, coalesce(sum(net), 0)::DOUBLE AS open_netrevenue
FROM (SELECT *, unnest(generate_series(order_date, last_open, INTERVAL 1 DAY))::DATE AS as_of_date FROM valued)
GROUP BY 1, 2
"""

SUPPLIER_CATALOG = f"""{STAR_SCHEMA}
SELECT productid, productname, categoryname, unitprice, unitsinstock, unitsonorder, supplierid,
       companyname AS suppliername, contactname AS suppliercontact, city AS suppliercity, country AS suppliercountry
FROM product_dim LEFT JOIN suppliers_dim USING (supplierid)
"""

SUPPLIER_PERFORMANCE = f"""{STAR_SCHEMA},
ranges AS (FROM suppliers_dim LEFT JOIN product_dim USING (supplierid))
FROM (SELECT supplierid, companyname, country, count(productid) AS product_count,
             coalesce(sum(unitsinstock), 0)::BIGINT AS unitsinstock
      FROM ranges GROUP BY ALL)
JOIN (SELECT supplierid, {PERFORMANCE} FROM ranges LEFT JOIN selected USING (productid) GROUP BY 1) USING (supplierid)
"""

STOCK_COVER = f"""{STAR_SCHEMA}
SELECT * EXCLUDE (last_ordered), CASE WHEN units_sold > 0 THEN 90 * available / units_sold END AS days_of_cover,
       last_ordered
FROM (SELECT productid, productname, coalesce(unitsinstock, 0)::BIGINT + coalesce(unitsonorder, 0) AS available,
             coalesce(sum(quantity) FILTER (orderdate >= (FROM today) - 89), 0)::BIGINT AS units_sold,
             max(orderdate) AS last_ordered
      FROM product_dim LEFT JOIN fact USING (productid) GROUP BY 1, 2, 3)
"""

ABC_CLASSES = f"""{STAR_SCHEMA}
SELECT productid, net::DOUBLE AS netrevenue, row_number() OVER ranking AS position,
       sum(net) OVER ranking::DOUBLE / sum(net) OVER ()::DOUBLE AS cumulative_share,
       CASE WHEN sum(net) OVER ranking - net < 0.80 * sum(net) OVER () THEN 'A'
            WHEN sum(net) OVER ranking - net < 0.95 * sum(net) OVER () THEN 'B' ELSE 'C' END AS abc_class
FROM (SELECT productid, sum(netrevenue) AS net FROM fact GROUP BY productid HAVING net > 0)
WINDOW ranking AS (ORDER BY net DESC, productid)
"""

PRICE_REALIZATION = f"""{STAR_SCHEMA}
SELECT *, netrevenue / nullif(list_value, 0) AS realization
FROM (SELECT categoryname, {MONTH} AS month, sum(listprice * quantity)::DOUBLE AS list_value,
             sum((listprice - unitprice) * quantity)::DOUBLE AS price_gap,
             sum(discountamount)::DOUBLE AS discountamount, {NET}
      FROM analysis
      JOIN (SELECT productid, unitprice::DECIMAL(26, 2) AS listprice FROM product_dim) USING (productid)
      WHERE analysis.netrevenue + listprice IS NOT NULL AND categoryname IS NOT NULL AND orderdate IS NOT NULL
      GROUP BY 1, 2)
"""

CUSTOMER_ORDER_VALUE = f"""{STAR_SCHEMA}
SELECT *, netrevenue / nullif(orders, 0) AS revenue_per_order
FROM (SELECT c.customer_id, c.company_name AS companyname, c.country, {ORDERS}, {NET}
      FROM customers c LEFT JOIN keyed_lines l
      ON l.customer_id = c.customer_id AND orderdate BETWEEN DATE '1996-10-11' AND DATE '1997-12-27'
      GROUP BY 1, 2, 3)
"""

COHORT_RETENTION = f"""{STAR_SCHEMA},
dated AS (
    SELECT *, min(orderdate) OVER (PARTITION BY customer_id) AS joined, strftime(joined, '%Y-%m') AS cohort
    FROM keyed_lines WHERE customer_id IS NOT NULL AND orderdate IS NOT NULL
)
SELECT cohort, date_diff('month', joined, orderdate)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, {ORDERS}, {NET}, active_customers / max(members) AS retention
FROM dated JOIN (SELECT cohort, count(DISTINCT customer_id) AS members FROM dated GROUP BY 1) USING (cohort)
GROUP BY 1, 2
"""
