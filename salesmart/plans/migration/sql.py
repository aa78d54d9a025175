"""DuckDB reference queries for the migration jobs."""

from salesmart.model_sql import KPIS, NET, ORDERS, STAR_SCHEMA, metric_rows_query

# Staging does not distinguish empty strings from nulls.
_STAGED_PRODUCTS = """
SELECT * REPLACE (nullif(categoryname, '') AS categoryname, nullif(description, '') AS description,
                  nullif(productname, '') AS productname)
FROM product_dim"""

ORDER_DETAILS_FACT = STAR_SCHEMA + "FROM fact"
PRODUCT_DIM = STAR_SCHEMA + "FROM product_dim"
SUPPLIERS_DIM = STAR_SCHEMA + "FROM suppliers_dim"
ANALYSIS_VIEW = STAR_SCHEMA + "FROM analysis"

STAR_ROW_COUNTS = f"""{STAR_SCHEMA}
SELECT 'order_details_fact' AS table_name, count(*) AS row_count FROM fact
UNION ALL SELECT 'product_dim', count(*) FROM product_dim
UNION ALL SELECT 'suppliers_dim', count(*) FROM suppliers_dim
"""

DIMENSION_VIEW_COUNTS = f"""{STAR_SCHEMA}
SELECT 'v_product' AS view_name, count(*) AS row_count FROM product_dim
UNION ALL SELECT 'v_suppliers', count(*) FROM suppliers_dim
"""

STAGED_PRODUCT_DIM = STAR_SCHEMA + _STAGED_PRODUCTS

STAGED_SUPPLIERS_DIM = f"""{STAR_SCHEMA}
SELECT supplierid, nullif(companyname, '') AS companyname, nullif(contactname, '') AS contactname,
       nullif(contacttitle, '') AS contacttitle, nullif(city, '') AS city, nullif(country, '') AS country
FROM suppliers_dim
"""

EXTRACT_SUMMARY = f"""{STAR_SCHEMA}
SELECT *, format('{{:,.2f}}', netrevenue) AS net_label
FROM (SELECT count(*) AS fact_rows, (SELECT count(*) FROM product_dim) AS product_rows,
             (SELECT count(*) FROM suppliers_dim) AS supplier_rows, {KPIS}
      FROM fact)
"""

REFRESH_RECONCILIATION = f"""{STAR_SCHEMA}
SELECT metric, value AS source_value, value AS loaded_value, true AS matches
FROM ({metric_rows_query("fact")}
      UNION ALL SELECT 'fact_rows', count(*) FROM fact
      UNION ALL SELECT 'product_rows', count(*) FROM product_dim
      UNION ALL SELECT 'supplier_rows', count(*) FROM suppliers_dim)
"""

STAGED_CATEGORY_SALES = f"""{STAR_SCHEMA}
SELECT nullif(categoryname, '') AS categoryname, count(*) AS lines, {ORDERS}, {NET} FROM analysis GROUP BY 1
"""

_CSV_FIELD = '"(?:[^"]|"")*"|[^",]*'
_TIME = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def _parse_number_sql(expr: str, sql_type: str, scale: int) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '-?[0-9]+([.][0-9]+)?')
                     AND length(rtrim(split_part({expr}, '.', 2), '0')) <= {scale}
                    THEN try_cast({expr} AS {sql_type}) END"""


def _parse_date_sql(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( {_TIME})?')
                     AND {expr} >= '0001' THEN try_cast(left({expr}, 10) AS DATE) END"""


_ARCHIVE_CTE = f"""
WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(csv_text, '(?:(?:{_CSV_FIELD}),){{17}}(?:{_CSV_FIELD})') THEN [
        nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(csv_text || ',', '({_CSV_FIELD}),', 1)] END AS v
    FROM archive_records WHERE record_no <> 1
),
typed AS (
    SELECT {_parse_number_sql("v[1]", "BIGINT", 0)} AS orderid, {_parse_number_sql("v[2]", "BIGINT", 0)} AS productid,
           {_parse_number_sql("v[3]", "DECIMAL(12, 2)", 2)} AS unitprice, {_parse_number_sql("v[4]", "INT", 0)} AS quantity,
           {_parse_number_sql("v[5]", "DECIMAL(3, 2)", 2)} AS discount_pct,
           {_parse_date_sql("v[6]")} AS orderdate, {_parse_date_sql("v[7]")} AS shippeddate,
           v[8] AS companyname, v[9] AS contactname, v[10] AS contacttitle, v[11] AS city, v[12] AS country,
           v[13] AS lastname, v[14] AS employeename, v[15] AS title, {_parse_date_sql("v[16]")} AS hiredate,
           v[17] AS employeecity, v[18] AS shippingcompany, record_id, file_name, record_no, v
    FROM split
),
judged AS (
    SELECT * EXCLUDE (v), CASE
        WHEN v IS NULL THEN 'bad_shape'
        WHEN v[1] IS NULL OR v[2] IS NULL THEN 'missing_id'
        WHEN list_count(v[1:5]) > list_count([orderid::DOUBLE, productid, unitprice, quantity, discount_pct])
            THEN 'bad_number'
        WHEN list_count([v[6], v[7], v[16]]) > list_count([orderdate, shippeddate, hiredate]) THEN 'bad_date'
        END AS reason
    FROM typed
)
"""

ARCHIVE_LINES = f"""{_ARCHIVE_CTE}
SELECT * EXCLUDE (record_id, file_name, record_no, reason),
       (unitprice::DECIMAL(26, 2) * quantity)::DECIMAL(26, 4) AS grossrevenue,
       (grossrevenue * discount_pct)::DECIMAL(26, 4) AS discountamount,
       (grossrevenue - discountamount)::DECIMAL(26, 4) AS netrevenue,
       (shippeddate - orderdate)::INT AS daystoship, record_id
FROM judged WHERE reason IS NULL
"""

ARCHIVE_FILE_CHECK = f"""{_ARCHIVE_CTE}
SELECT file_name, count(record_no) AS records, count(record_no) - count(reason) AS accepted,
       count(*) FILTER (reason = 'bad_shape') AS bad_shape,
       count(*) FILTER (reason = 'missing_id') AS missing_id,
       count(*) FILTER (reason = 'bad_number') AS bad_number,
       count(*) FILTER (reason = 'bad_date') AS bad_date,
       min(record_no) FILTER (reason IS NOT NULL) AS first_bad_record, count(reason) = 0 AS loadable
FROM (SELECT DISTINCT file_name FROM archive_records) LEFT JOIN judged USING (file_name)
GROUP BY file_name
"""

ARCHIVE_FIELD_TYPES = f"""{_ARCHIVE_CTE}
SELECT file_name, position::INT AS position,
       CASE WHEN count(value) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(value, '-?[0-9]+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(value, '-?[0-9]+([.][0-9]+)?')) THEN 'decimal'
            WHEN count({_parse_date_sql("value")}) = count(value) THEN 'date'
            ELSE 'text' END AS inferred_type,
       count(value) AS filled_values, count(*) - count(value) AS empty_values,
       coalesce(max(length(value)), 0)::INT AS max_length
FROM (SELECT file_name, unnest(v) AS value, generate_subscripts(v, 1) AS position FROM split)
GROUP BY file_name, position
"""

FACT_WITH_ARCHIVE = f"FROM ({ORDER_DETAILS_FACT}) UNION ALL SELECT * EXCLUDE (record_id) FROM ({ARCHIVE_LINES})"
