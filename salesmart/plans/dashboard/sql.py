"""DuckDB SQL reference queries for the dashboard results."""

from salesmart.model_sql import (
    AVG_DAYS,
    DISCOUNT,
    GROSS,
    KPIS,
    MONTH,
    NET,
    ORDERS,
    PERFORMANCE,
    QUANTITY,
    STAR_SCHEMA,
)

_SLICER_PREDICATE = "categoryname = 'Pantry Staples' AND country = 'Veldoria' AND title = 'Field Seller'"
_STOCK_AGGREGATES = """coalesce(sum(unitsinstock), 0)::BIGINT AS unitsinstock,
            coalesce(sum(unitsonorder), 0)::BIGINT AS unitsonorder"""
_REVENUE_PER_ORDER = """coalesce(sum(netrevenue), 0)::DOUBLE / count(DISTINCT orderid) AS revenue_per_order,
                round_even(revenue_per_order, 0)::BIGINT AS rounded"""


def _group_by_sql(
    label: str, aggregates: str, rows: str = "selected", named: str | None = None
) -> str:
    return f"SELECT {label} AS {named or label}, {aggregates} FROM {rows} WHERE {label} IS NOT NULL GROUP BY 1"


def _panel_sql(
    name: str,
    label: str,
    aggregates: str,
    order_by: str = "label",
    rows: str = "selected",
) -> str:
    return f"""SELECT '{name}' AS panel, row_number() OVER (ORDER BY {order_by})::INT AS position, *
               FROM ({_group_by_sql(label, aggregates, rows, named="label")})"""


def _ranking_panels_sql(label: str) -> str:
    return f"""({_panel_sql("top", label, ORDERS, "orders DESC, label")} QUALIFY position <= 5)
               UNION ALL ({_panel_sql("bottom", label, ORDERS, "orders, label")} QUALIFY position <= 5)"""


def _compact_number_sql(column: str) -> str:
    return f"CASE WHEN {column} >= 1000 THEN printf('%.1fK', {column} / 1000) ELSE printf('%.0f', {column}::DOUBLE) END"


_SHORT_LABELS = f"""{_compact_number_sql("grossrevenue")} AS gross_label, {_compact_number_sql("discountamount")} AS discount_label,
                    {_compact_number_sql("netrevenue")} AS net_label, {_compact_number_sql("quantity")} AS quantity_label"""
_ORDERS_LABEL = "format('{:,}', orders) AS orders_label"
_DAYS_LABEL = "printf('%.2f', avg_days) AS days_label"

KPI_CARDS = f"""{STAR_SCHEMA}
SELECT *, {_SHORT_LABELS}, {_ORDERS_LABEL}, {_DAYS_LABEL} FROM (SELECT {KPIS} FROM selected)
"""

SLICED_KPIS = f"""{STAR_SCHEMA}
SELECT count(*) AS lines, count(shippeddate) AS shipped_lines, {KPIS} FROM selected WHERE {_SLICER_PREDICATE}
"""

MONTHLY_KPIS = STAR_SCHEMA + _group_by_sql(MONTH, KPIS, named="month")
MONTHLY_TREND = STAR_SCHEMA + _group_by_sql(MONTH, f"{ORDERS}, {GROSS}", named="month")
SHIPPING_SPEED = STAR_SCHEMA + _group_by_sql("shippingcompany", AVG_DAYS)
ORDERS_BY_PRODUCT = STAR_SCHEMA + _group_by_sql("productname", ORDERS)
TOP_PRODUCTS = ORDERS_BY_PRODUCT + " ORDER BY orders DESC, productname LIMIT 5"
BOTTOM_PRODUCTS = ORDERS_BY_PRODUCT + " ORDER BY orders, productname LIMIT 5"
CATEGORY_PERFORMANCE = STAR_SCHEMA + _group_by_sql("categoryname", PERFORMANCE)
STOCK_BY_CATEGORY = STAR_SCHEMA + _group_by_sql(
    "categoryname", _STOCK_AGGREGATES, "product_dim"
)
UNITS_IN_STOCK = f"SELECT categoryname, unitsinstock FROM ({STOCK_BY_CATEGORY})"
ORDERS_BY_EMPLOYEE = STAR_SCHEMA + _group_by_sql("employeename", ORDERS)
TOP_EMPLOYEES = ORDERS_BY_EMPLOYEE + " ORDER BY orders DESC, employeename LIMIT 5"
BOTTOM_EMPLOYEES = ORDERS_BY_EMPLOYEE + " ORDER BY orders, employeename LIMIT 5"
TITLE_PERFORMANCE = STAR_SCHEMA + _group_by_sql("title", PERFORMANCE)
REVENUE_BY_TITLE = STAR_SCHEMA + _group_by_sql("title", NET)
EMPLOYEE_ORDER_VALUE = STAR_SCHEMA + _group_by_sql("employeename", _REVENUE_PER_ORDER)

REVENUE_BY_LOCATION = f"""{STAR_SCHEMA}
SELECT country, city, {NET} FROM selected WHERE country || city IS NOT NULL GROUP BY country, city
"""

COUNTRY_SUMS = STAR_SCHEMA + _group_by_sql(
    "country", f"{QUANTITY}, {GROSS}, {DISCOUNT}, {NET}"
)
COUNTRY_ORDERS = STAR_SCHEMA + _group_by_sql("country", ORDERS)
COUNTRY_DAYS_TO_SHIP = STAR_SCHEMA + _group_by_sql("country", AVG_DAYS)
COUNTRY_REVENUE = STAR_SCHEMA + _group_by_sql("country", NET)
COUNTRY_ORDER_VALUE = STAR_SCHEMA + _group_by_sql("country", _REVENUE_PER_ORDER)
COUNTRY_CARD_LABELS = f"{STAR_SCHEMA} SELECT country, {_SHORT_LABELS} FROM ({_group_by_sql('country', KPIS)})"

COUNTRY_REPORT_LABELS = f"""{STAR_SCHEMA}
SELECT country, {_ORDERS_LABEL}, format('{{:,.2f}}', netrevenue) AS net_label, {_DAYS_LABEL}
FROM ({_group_by_sql("country", KPIS)})
"""

REVENUE_WATERFALL = f"""{STAR_SCHEMA}
SELECT row_number() OVER steps::INT AS step, title, net::DOUBLE AS netrevenue,
       (sum(net) OVER steps - net)::DOUBLE AS start_value, sum(net) OVER steps::DOUBLE AS end_value,
       CASE WHEN net < 0 THEN 'decrease' ELSE 'increase' END AS direction
FROM ({_group_by_sql("title", "coalesce(sum(netrevenue), 0) AS net")}) WINDOW steps AS (ORDER BY title)
"""

OVERVIEW_PAGE = f"""{STAR_SCHEMA}
SELECT 'kpi' AS panel, 1 AS position, NULL::VARCHAR AS label, NULL::VARCHAR AS sublabel, {KPIS} FROM selected
UNION ALL BY NAME
SELECT 'geo' AS panel, row_number() OVER (ORDER BY country, city)::INT AS position, country AS label,
       city AS sublabel, {NET}
FROM selected WHERE country || city IS NOT NULL GROUP BY country, city
UNION ALL BY NAME {_panel_sql("month", MONTH, f"{ORDERS}, {GROSS}")}
UNION ALL BY NAME {_panel_sql("shipper", "shippingcompany", AVG_DAYS, "avg_days NULLS LAST, label")}
"""

PRODUCT_PAGE = f"""{STAR_SCHEMA}
{_panel_sql("category", "categoryname", PERFORMANCE)}
UNION ALL BY NAME {_panel_sql("stock", "categoryname", _STOCK_AGGREGATES, rows="product_dim")}
UNION ALL BY NAME ({_ranking_panels_sql("productname")})
"""

EMPLOYEE_PAGE = f"""{STAR_SCHEMA}
{_panel_sql("title", "title", PERFORMANCE)}
UNION ALL BY NAME {_panel_sql("per_order", "employeename", _REVENUE_PER_ORDER, "revenue_per_order DESC, label")}
UNION ALL BY NAME ({_ranking_panels_sql("employeename")})
"""

_OPTIONS = """
SELECT slicer, row_number() OVER (PARTITION BY slicer ORDER BY value)::INT AS position, value
FROM (SELECT 'category' AS slicer, categoryname AS value FROM analysis
      UNION SELECT 'country', country FROM analysis UNION SELECT 'title', title FROM analysis)
WHERE value IS NOT NULL"""

SLICER_OPTIONS = STAR_SCHEMA + _OPTIONS
ORDER_DATE_BOUNDS = (
    STAR_SCHEMA
    + "SELECT min(orderdate) AS first_date, max(orderdate) AS last_date FROM fact"
)

SIDEBAR = f"""{SLICER_OPTIONS}
UNION ALL SELECT unnest(['category', 'country', 'title']), 0, 'All'
UNION ALL SELECT 'date', 1, min(orderdate)::VARCHAR FROM fact
UNION ALL SELECT 'date', 2, max(orderdate)::VARCHAR FROM fact
"""

HIERARCHY_OPTIONS = f"""{STAR_SCHEMA}
SELECT slicer, parent, child, row_number() OVER (PARTITION BY slicer, parent ORDER BY child)::INT AS position,
       count(*) AS lines
FROM (SELECT 'category_product' AS slicer, categoryname AS parent, productname AS child FROM analysis
      UNION ALL SELECT 'country_city', country, city FROM analysis
      UNION ALL SELECT 'title_employee', title, employeename FROM analysis)
WHERE parent || child IS NOT NULL GROUP BY slicer, parent, child
"""


def _rollup_sql(
    levels: str, parent: str, child: str, aggregates: str, rows: str = "selected"
) -> str:
    return f"""{STAR_SCHEMA}
    SELECT [{levels}, 'total'][grouping({parent}) + grouping({child}) + 1] AS level, {parent}, {child}, {aggregates}
    FROM {rows} WHERE {parent} IS NOT NULL GROUP BY ROLLUP ({parent}, {child})"""


CATEGORY_ROLLUP = _rollup_sql(
    "'product', 'category'", "categoryname", "productname", PERFORMANCE
)
TITLE_ROLLUP = _rollup_sql("'employee', 'title'", "title", "employeename", PERFORMANCE)
STOCK_ROLLUP = _rollup_sql(
    "'product', 'category'",
    "categoryname",
    "productname",
    _STOCK_AGGREGATES,
    "product_dim",
)

_PRESET_MATCHES_CTE = f"""{STAR_SCHEMA},
matched AS (
    SELECT preset_id, line.* FROM filter_presets p JOIN analysis line
    ON coalesce(p.category_name, 'All') IN ('All', line.categoryname)
    AND coalesce(p.product_name, 'All') IN ('All', line.productname)
    AND coalesce(p.country, 'All') IN ('All', line.country)
    AND coalesce(p.city, 'All') IN ('All', line.city)
    AND coalesce(p.title, 'All') IN ('All', line.title)
    AND coalesce(p.employee_name, 'All') IN ('All', line.employeename)
    AND (start_date IS NULL OR end_date IS NULL OR orderdate BETWEEN start_date AND end_date)
)"""

PRESET_KPIS = f"""{_PRESET_MATCHES_CTE}
SELECT preset_id, {KPIS} FROM filter_presets LEFT JOIN matched USING (preset_id) GROUP BY preset_id
"""

PRESET_CHARTS = _PRESET_MATCHES_CTE + " UNION ALL ".join(
    f"""SELECT preset_id, '{chart}' AS chart, {label} AS label, {sublabel}::VARCHAR AS sublabel, {value} AS value
        FROM matched WHERE label IS NOT NULL AND (sublabel IS NOT NULL OR chart <> 'geo') GROUP BY 1, 2, 3, 4"""
    for chart, label, sublabel, value in [
        ("geo", "country", "city", "coalesce(sum(netrevenue), 0)::DOUBLE"),
        ("category", "categoryname", "NULL", "coalesce(sum(netrevenue), 0)::DOUBLE"),
        ("title", "title", "NULL", "coalesce(sum(netrevenue), 0)::DOUBLE"),
        (
            "per_order",
            "employeename",
            "NULL",
            "coalesce(sum(netrevenue), 0)::DOUBLE / count(DISTINCT orderid)",
        ),
        ("shipper", "shippingcompany", "NULL", "avg(daystoship)"),
    ]
)

PRESET_TRENDS = f"""{_PRESET_MATCHES_CTE}
SELECT preset_id, {MONTH} AS month, {ORDERS}, {GROSS} FROM matched WHERE orderdate IS NOT NULL GROUP BY 1, 2
"""

PRESET_RANKINGS = f"""{_PRESET_MATCHES_CTE}
SELECT preset_id, ranking,
       row_number() OVER (PARTITION BY preset_id, ranking ORDER BY sign * orders, productname)::INT AS position,
       productname, orders
FROM (SELECT preset_id, productname, {ORDERS} FROM matched WHERE productname IS NOT NULL GROUP BY 1, 2),
     (VALUES ('top', -1), ('bottom', 1)) ends(ranking, sign)
QUALIFY position <= 5
"""

SLICER_CUBE = f"""{STAR_SCHEMA}
SELECT categoryname, country, title, month, {KPIS}
FROM (SELECT *, {MONTH} AS month FROM analysis) GROUP BY CUBE (categoryname, country, title, month)
HAVING count(*) > 0
   AND bit_count(grouping(categoryname, country, title, month)) + list_count([categoryname, country, title, month]) = 4
"""


def _snapshot_reports_sql(generation: int, rows: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT {generation} AS generation, '{report}' AS report, *
            FROM ({_group_by_sql(report, f"{ORDERS}, {NET}", rows, named="label")})"""
        for report in ("country", "title")
    )


SNAPSHOT_REPORTS = STAR_SCHEMA + _snapshot_reports_sql(1, "fact")
REFRESHED_SNAPSHOT_REPORTS = (
    f"{SNAPSHOT_REPORTS} UNION ALL {_snapshot_reports_sql(2, 'changed_fact')}"
)

TOP_PRODUCTS_PER_CITY = f"""{STAR_SCHEMA}
SELECT country, city,
       row_number() OVER (PARTITION BY country, city ORDER BY orders DESC, productname)::INT AS position,
       productname, orders, netrevenue, city_netrevenue
FROM (SELECT country, city, productname, {ORDERS}, {NET},
             coalesce(sum(sum(selected.netrevenue)) OVER (PARTITION BY country, city), 0)::DOUBLE AS city_netrevenue
      FROM selected GROUP BY country, city, productname)
WHERE country || city || productname IS NOT NULL QUALIFY position <= 5
"""

ALL_LINES = STAR_SCHEMA + "FROM analysis"
CATEGORY_LINES = ALL_LINES + " WHERE categoryname = 'Pantry Staples'"
COUNTRY_LINES = ALL_LINES + " WHERE country = 'Veldoria'"
TITLE_LINES = ALL_LINES + " WHERE title = 'Field Seller'"
DATE_RANGE_LINES = STAR_SCHEMA + "FROM selected"
SLICED_LINES = f"{DATE_RANGE_LINES} WHERE {_SLICER_PREDICATE}"

DRILLED_LINES = f"""{SLICED_LINES}
AND productname = 'Quenvald Fine Flour 5 kg' AND city = 'Port Amsel' AND employeename = 'Ilvane'
"""


def _order_lines_sql(columns: str) -> str:
    return f"{STAR_SCHEMA} SELECT orderid, productid, {columns} FROM keyed_lines"


LINE_GROSS_REVENUE = _order_lines_sql("unitprice, quantity, grossrevenue")
LINE_DISCOUNTS = _order_lines_sql("grossrevenue, discount_pct, discountamount")
LINE_NET_REVENUE = _order_lines_sql("grossrevenue, discountamount, netrevenue")
LINE_DAYS_TO_SHIP = _order_lines_sql("orderdate, shippeddate, daystoship")
SHIPPED_LINES = LINE_DAYS_TO_SHIP + " WHERE daystoship IS NOT NULL"
LINE_MONTHS = _order_lines_sql(f"orderdate, {MONTH} AS month")
LINE_ORDERS = _order_lines_sql("orderdate, customer_id, employee_id, ship_via")
LINE_CUSTOMERS = _order_lines_sql(
    "companyname, contactname, contacttitle, city, country"
)
LINE_EMPLOYEES = _order_lines_sql(
    "lastname, employeename, title, hiredate, employeecity"
)
LINE_SHIPPERS = _order_lines_sql("shippingcompany")
