"""DuckDB SQL reference queries that reproduce the incremental jobs' results as full rebuilds."""

from salesmart.model_sql import AVG_DAYS, GROSS, MONTH, NET, ORDERS, STAR_SCHEMA

MERGED_ORDERS = STAR_SCHEMA + "FROM changed_orders"
REFRESHED_FACT = STAR_SCHEMA + "FROM changed_fact"

UPSERTED_PRODUCT_DIM = f"""{STAR_SCHEMA}
SELECT category_id AS categoryid, category_name AS categoryname, description, product_id AS productid,
       product_name AS productname, supplier_id AS supplierid, unit_price AS unitprice,
       units_in_stock AS unitsinstock, units_on_order AS unitsonorder
FROM changed_products JOIN categories USING (category_id)
"""

_IN_RANGE = "coalesce(orderdate BETWEEN DATE '1998-05-15' AND DATE '1998-06-30', false)"

BACKFILLED_MONTHS = f"""{STAR_SCHEMA}
SELECT {MONTH} AS month, count(*) AS lines, count(shippeddate) AS shipped_lines, {ORDERS}, {NET}
FROM (FROM fact WHERE NOT {_IN_RANGE} UNION ALL FROM changed_fact WHERE {_IN_RANGE}) GROUP BY 1
"""

MONTHLY_COUNTRY_SUMMARY = f"""{STAR_SCHEMA}
SELECT {MONTH} AS month, country, {ORDERS}, {GROSS}
FROM changed_fact WHERE orderdate IS NOT NULL AND country IS NOT NULL GROUP BY 1, 2
"""

CAUGHT_UP_CATEGORIES = " UNION ALL ".join(
    f"""(
WITH order_changes AS (FROM main.order_changes WHERE received_at < TIMESTAMPTZ '{cut_off} 00:00:00+00'),
product_changes AS (FROM main.product_changes WHERE received_at < TIMESTAMPTZ '{cut_off} 00:00:00+00')
FROM ({STAR_SCHEMA}
      SELECT {run} AS run, category_name AS categoryname, count(*) AS lines, {ORDERS}, {NET}, {AVG_DAYS}
      FROM changed_fact LEFT JOIN changed_products ON product_id = productid LEFT JOIN categories USING (category_id)
      GROUP BY category_name))"""
    for run, cut_off in enumerate(["1998-07-11", "1998-07-21", "9999-12-31"], start=1)
)

_DEDUPLICATED_PRODUCT_CHANGES = """
    FROM product_changes QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY change_id DESC) = 1"""

PRODUCT_VERSIONS = f"""
WITH events AS (
    SELECT *, CASE WHEN change_op <> 'D' THEN (product_name, category_id, unit_price) END AS state
    FROM (SELECT *, 'I' AS change_op FROM products UNION ALL BY NAME ({_DEDUPLICATED_PRODUCT_CHANGES}))
),
periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY product_id ORDER BY changed_at NULLS FIRST) AS valid_to
    FROM (FROM events
          QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY product_id ORDER BY changed_at NULLS FIRST))
)
SELECT product_id AS productid,
       row_number() OVER (PARTITION BY product_id ORDER BY changed_at NULLS FIRST)::INT AS version,
       product_name AS productname, category_id AS categoryid, unit_price AS unitprice,
       changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods WHERE change_op <> 'D'
"""

LIST_PRICE_AT_ENTRY = f"""
WITH entered AS (
    FROM order_details
    JOIN (SELECT order_id, min(changed_at) AS entered_at FROM order_changes WHERE change_op = 'I' GROUP BY 1)
    USING (order_id)
)
SELECT order_id AS orderid, line.product_id AS productid, entered_at, line.unit_price AS unitprice, quantity,
       CASE WHEN change_op IS NULL THEN opening.unit_price WHEN change_op <> 'D' THEN latest.unit_price END
           AS listprice,
       listprice - line.unit_price AS price_gap
FROM entered line
ASOF LEFT JOIN ({_DEDUPLICATED_PRODUCT_CHANGES}) latest ON latest.product_id = line.product_id AND entered_at >= changed_at
LEFT JOIN products opening ON opening.product_id = line.product_id
"""
