"""The star schema in DuckDB SQL: shared CTEs for the reference queries that tests compare results against."""

# Aggregate expressions for the six KPIs over the fact table, individually and combined.
ORDERS = "count(DISTINCT orderid) AS orders"
QUANTITY = "coalesce(sum(quantity), 0)::BIGINT AS quantity"
GROSS = "coalesce(sum(grossrevenue), 0)::DOUBLE AS grossrevenue"
DISCOUNT = "coalesce(sum(discountamount), 0)::DOUBLE AS discountamount"
NET = "coalesce(sum(netrevenue), 0)::DOUBLE AS netrevenue"
AVG_DAYS = "avg(daystoship) AS avg_days"
PERFORMANCE = f"{ORDERS}, {QUANTITY}, {GROSS}, {DISCOUNT}, {NET}"
KPIS = f"{PERFORMANCE}, {AVG_DAYS}"

MONTH = "strftime(orderdate, '%Y-%m')"


def fact_rows_query(headers_table: str) -> str:
    """Return SQL that selects the fact rows, including foreign keys, for the orders in ``headers_table``."""
    return f"""
    SELECT priced.* EXCLUDE (grossrevenue, discountamount, netrevenue),
           order_date AS orderdate, shipped_date AS shippeddate,
           buyer.* EXCLUDE (id), seller.* EXCLUDE (id), shippingcompany,
           grossrevenue, discountamount, netrevenue, (shipped_date - order_date)::INT AS daystoship,
           customer_id, employee_id, ship_via
    FROM {headers_table}
    JOIN priced ON orderid = order_id
    LEFT JOIN customers buyer(id, companyname, contactname, contacttitle, city, country)
           ON buyer.id = customer_id
    LEFT JOIN employees seller(id, lastname, employeename, title, hiredate, employeecity)
           ON seller.id = employee_id
    LEFT JOIN shippers carrier(id, shippingcompany) ON carrier.id = ship_via"""


def _apply_changes_query(table: str, changes_table: str, key: str) -> str:
    return f"""
    SELECT *, NULL::BIGINT AS last_change_id FROM {table} WHERE {key} NOT IN (SELECT {key} FROM {changes_table})
    UNION ALL
    SELECT * EXCLUDE (change_id, change_op, changed_at, received_at), change_id
    FROM (FROM {changes_table}
          QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY changed_at DESC, change_id DESC) = 1)
    WHERE change_op <> 'D'"""


STAR_SCHEMA = f"""
WITH RECURSIVE priced AS (
    SELECT *, (unitprice::DECIMAL(26, 2) * quantity)::DECIMAL(26, 4) AS grossrevenue,
           (grossrevenue * discount_pct)::DECIMAL(26, 4) AS discountamount,
           (grossrevenue - discountamount)::DECIMAL(26, 4) AS netrevenue
    FROM order_details line(orderid, productid, unitprice, quantity, discount_pct)
),
keyed_lines AS ({fact_rows_query("order_headers")}),
fact AS (SELECT * EXCLUDE (customer_id, employee_id, ship_via) FROM keyed_lines),
product_dim AS (
    FROM categories kind(categoryid, categoryname, description)
    JOIN products item(productid, productname, supplierid, categoryid, unitprice, unitsinstock, unitsonorder)
    USING (categoryid)
),
suppliers_dim AS (FROM suppliers vendor(supplierid, companyname, contactname, contacttitle, city, country)),
analysis AS (
    FROM fact
    LEFT JOIN (SELECT productid, categoryname, productname, unitsinstock, unitsonorder FROM product_dim)
    USING (productid)
),
selected AS (FROM analysis WHERE orderdate BETWEEN DATE '1996-10-11' AND DATE '1997-12-27'),
today AS (SELECT max(order_date) AS today FROM order_headers),
changed_orders AS ({_apply_changes_query("order_headers", "order_changes", "order_id")}),
changed_fact AS (SELECT * EXCLUDE (customer_id, employee_id, ship_via) FROM ({fact_rows_query("changed_orders")})),
changed_products AS ({_apply_changes_query("products", "product_changes", "product_id")})
"""


def metric_rows_query(lines_table: str, month: bool = False) -> str:
    """Return SQL that unpivots the six KPIs of ``lines_table`` to ``metric`` and ``value``. Empty sums stay null."""
    month_column = f"{MONTH} AS month," if month else ""
    return f"""
    FROM (SELECT {month_column} count(DISTINCT orderid)::DOUBLE AS orders, sum(quantity)::DOUBLE AS quantity,
                 sum(grossrevenue)::DOUBLE AS grossrevenue, sum(discountamount)::DOUBLE AS discountamount,
                 sum(netrevenue)::DOUBLE AS netrevenue, {AVG_DAYS}
          FROM {lines_table} GROUP BY ALL)
    UNPIVOT INCLUDE NULLS
        (value FOR metric IN (orders, quantity, grossrevenue, discountamount, netrevenue, avg_days))"""
