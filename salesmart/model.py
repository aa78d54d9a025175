"""The star schema, defined as lazy DataFrames over the source tables.

Order lines are inner-joined to orders, and products to categories. Every other relationship is a left join that
yields nulls for unmatched keys.

Spark cannot eliminate a lookup join whose columns are unused, because it does not know that the join key is unique.
Reports therefore declare the attributes they need, and only the tables providing those attributes are joined.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import days_to_ship
from salesmart.functions.revenue import discount_amount, gross_revenue, net_revenue
from salesmart.operators.changes import apply_changes
from salesmart.operators.columns import union_by_name
from salesmart.operators.filters import UNFILTERED, Selection
from salesmart.operators.joins import with_lookup_hint, join_grouped, join_lookup
from salesmart.operators.measures import SUMS, sum_columns
from salesmart.operators.parallelism import (
    is_broadcastable,
    get_shuffle_partitions,
    estimate_task_count,
)
from salesmart.schemas import (
    FACT,
    PRODUCT_DIM,
    SUPPLIERS_DIM,
    VIEW_COLUMNS,
    VIEW_PRODUCT_COLUMNS,
    StarTable,
)
from salesmart.sources.scratch import materialize
from salesmart.sources.tables import Source, replacing

# Mappings from model column name to source column name.
_LINE_COLUMN_MAP = {
    "orderid": "order_id",
    "productid": "product_id",
    "unitprice": "unit_price",
    "quantity": "quantity",
    "discount_pct": "discount",
}
_ORDER_COLUMN_MAP = {
    "orderid": "order_id",
    "orderdate": "order_date",
    "shippeddate": "shipped_date",
}
_COMPANY_COLUMN_MAP = {
    "companyname": "company_name",
    "contactname": "contact_name",
    "contacttitle": "contact_title",
    "city": "city",
    "country": "country",
}
_EMPLOYEE_COLUMN_MAP = {
    "lastname": "last_name",
    "employeename": "first_name",
    "title": "title",
    "hiredate": "hire_date",
    "employeecity": "city",
}
_SHIPPER_COLUMN_MAP = {"shippingcompany": "company_name"}
_CATEGORY_COLUMN_MAP = {"categoryid": "category_id", "categoryname": "category_name"}
_PRODUCT_COLUMN_MAP = {
    "productid": "product_id",
    "productname": "product_name",
    "supplierid": "supplier_id",
    "categoryid": "category_id",
    "unitprice": "unit_price",
    "unitsinstock": "units_in_stock",
    "unitsonorder": "units_on_order",
}

# Lookup tables referenced by an order, as table name -> (foreign key, attribute column map).
_ORDER_LOOKUPS = {
    "customers": ("customer_id", _COMPANY_COLUMN_MAP),
    "employees": ("employee_id", _EMPLOYEE_COLUMN_MAP),
    "shippers": ("ship_via", _SHIPPER_COLUMN_MAP),
}

# Product attributes available to order lines. The list price is renamed to avoid colliding with the line's price.
_PRODUCT_ATTRIBUTES = [*VIEW_PRODUCT_COLUMNS, "supplierid", "listprice"]


def _rename_columns(df: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    source_to_model = {
        source_name: model_name for model_name, source_name in column_map.items()
    }
    return df.toDF(*(source_to_model.get(column, column) for column in df.columns))


def with_amounts(lines: DataFrame) -> DataFrame:
    """Add gross revenue, discount amount and net revenue columns to ``lines``."""
    price = F.col("unitprice")
    quantity = F.col("quantity")
    discount_rate = F.col("discount_pct")
    amounts = {
        "grossrevenue": gross_revenue(price, quantity),
        "discountamount": discount_amount(price, quantity, discount_rate),
        "netrevenue": net_revenue(price, quantity, discount_rate),
    }
    return lines.withColumns(amounts)


def priced_lines(source: Source) -> DataFrame:
    """Return all ``order_details`` rows with the three amount columns, including lines with no matching order."""
    return with_amounts(_rename_columns(source["order_details"], _LINE_COLUMN_MAP))


def line_sums(source: Source) -> DataFrame:
    """Aggregate ``order_details`` by order id into a ``lines`` count and summed measures."""
    return (
        priced_lines(source)
        .groupBy("orderid")
        .agg(F.count("*").alias("lines"), *sum_columns(SUMS))
    )


def with_order_attributes(df: DataFrame, source: Source, *attributes: str) -> DataFrame:
    """Left-join whichever of the customer, employee and shipper tables ``attributes`` requires."""
    if _COMPANY_COLUMN_MAP.keys() & attributes:
        df = df.join(
            _rename_columns(source["customers"], _COMPANY_COLUMN_MAP),
            "customer_id",
            "left",
        )
    if _EMPLOYEE_COLUMN_MAP.keys() & attributes:
        df = df.join(
            _rename_columns(source["employees"], _EMPLOYEE_COLUMN_MAP),
            "employee_id",
            "left",
        )
    if _SHIPPER_COLUMN_MAP.keys() & attributes:
        shippers = _rename_columns(
            source["shippers"], {"ship_via": "shipper_id", **_SHIPPER_COLUMN_MAP}
        )
        df = df.join(shippers, "ship_via", "left")
    return df


def orders(source: Source, *attributes: str) -> DataFrame:
    """Return one row per order, even if it has no lines, with its keys, dates, days to ship and ``attributes``."""
    headers = _rename_columns(source["order_headers"], _ORDER_COLUMN_MAP)
    enriched_headers = headers.withColumn(
        "daystoship", days_to_ship(F.col("orderdate"), F.col("shippeddate"))
    )
    return with_order_attributes(enriched_headers, source, *attributes)


def order_lines(
    source: Source, *attributes: str, selection: Selection = UNFILTERED
) -> DataFrame:
    """Return the selected order lines with their amounts, the columns of :func:`orders`, and ``attributes``.

    Customers are joined once per order rather than per line. The order join comes last, which leaves the lines
    partitioned by order for distinct order counts. The wide amount columns are computed only after that join.

    When the product name is required, both joins avoid sorting the lines. The distinct order count then keeps an
    aggregation entry for nearly every line, so the partition count scales with the input size.
    """
    required_columns = {*attributes, *selection.labels}
    lines = _rename_columns(source["order_details"], _LINE_COLUMN_MAP)
    headers = orders(source, *required_columns)
    if required_columns.intersection(_PRODUCT_ATTRIBUTES):
        product_lookup = product_dim(source).withColumnRenamed("unitprice", "listprice")
        product_lookup = product_lookup.select("productid", *_PRODUCT_ATTRIBUTES)
        if "productname" in required_columns:
            product_names = source["products"].select("product_id", "product_name")
            lines = join_lookup(
                lines,
                product_lookup,
                "productid",
                sized_like=product_names,
                spread_by="orderid",
            )
        else:
            lines = lines.join(product_lookup, "productid", "left")
    if "productname" in required_columns:
        spark = lines.sparkSession
        num_tasks = estimate_task_count(source["order_details"])
        if num_tasks > spark.sparkContext.defaultParallelism:
            lines = lines.repartition(
                max(num_tasks, get_shuffle_partitions(spark)), "orderid"
            )
            headers = with_lookup_hint(headers, tasks=num_tasks)
        else:
            headers = with_lookup_hint(headers)
    return with_amounts(selection.apply(lines.join(headers, "orderid")))


def with_totals(headers: DataFrame, source: Source, how: str = "inner") -> DataFrame:
    """Join per-order line totals to the output of :func:`orders`. A left join keeps orders without lines."""
    return with_line_sums(headers, line_sums(source), how)


def with_line_sums(headers: DataFrame, line_totals: DataFrame, how: str) -> DataFrame:
    """Add the same columns as :func:`with_totals`, using precomputed :func:`line_sums`."""
    line_count = F.col("lines")
    shipping_days = F.col("daystoship")
    return headers.join(line_totals, "orderid", how).withColumns(
        {
            "orders": line_count.isNotNull().cast("long"),
            "shipped_lines": F.when(F.col("shippeddate").isNotNull(), line_count),
            "timed_lines": F.when(shipping_days.isNotNull(), line_count),
            "total_days": shipping_days * line_count,
        }
    )


def order_totals(
    source: Source, *attributes: str, selection: Selection = UNFILTERED
) -> DataFrame:
    """Return totals for each selected order that has lines, for reports that need no product columns.

    Lines are pre-aggregated before the shuffle, so large orders cause no skew and orders need no distinct count.
    """
    return with_totals(
        selection.apply(orders(source, *attributes, *selection.labels)), source
    )


def sales(
    source: Source, *attributes: str, selection: Selection = UNFILTERED
) -> DataFrame:
    """Return sales at the cheapest grain for ``attributes``: order totals, or lines if product columns are needed."""
    needs_products = {*attributes, *selection.labels}.intersection(
        ["productid", *_PRODUCT_ATTRIBUTES]
    )
    return (order_lines if needs_products else order_totals)(
        source, *attributes, selection=selection
    )


def last_order_date(source: Source) -> Column:
    """Return the latest order date as a scalar subquery. Reports use it as their as-of date."""
    return source["order_headers"].agg(F.max("order_date")).scalar()


def fact(source: Source) -> DataFrame:
    """Build the denormalized fact table: one row per order line, with its customer, employee, shipper and amounts."""
    # Join the two small lookup tables after the large join to keep their string columns out of the shuffle.
    lines = order_lines(source, *_COMPANY_COLUMN_MAP)
    return with_order_attributes(
        lines, source, *_EMPLOYEE_COLUMN_MAP, *_SHIPPER_COLUMN_MAP
    ).select(FACT.columns)


def fact_in_key_order(source: Source, skew_threshold: int = 100_000) -> DataFrame:
    """Return :func:`fact` sorted by order and product, without shuffling or sorting the wide fact rows.

    Narrow order lines are sorted together with one header row per order, whose attributes are then copied to them.
    An order with more than ``skew_threshold`` lines gets one header row per product so that it can be split across
    tasks. These skewed orders are detected eagerly.
    """
    lines = (
        _rename_columns(source["order_details"], _LINE_COLUMN_MAP)
        .select(*_LINE_COLUMN_MAP)
        .filter(F.col("orderid").isNotNull())
    )
    skewed_orders = materialize(
        lines.groupBy("orderid").count().filter(F.col("count") > skew_threshold),
        "large_orders",
    )
    split_key = F.when(F.col("count").isNotNull(), F.col("productid")).alias("part")
    order_splits = materialize(
        lines.join(skewed_orders, "orderid").select("orderid", split_key).distinct(),
        "order_parts",
    )

    # A broadcast join preserves row order, so its string columns can be deferred until after the sort.
    header_columns = ["orderdate", "shippeddate", "daystoship"]
    deferred_columns = []
    broadcast_tables = {}
    for table_name, (join_key, attributes) in _ORDER_LOOKUPS.items():
        if is_broadcastable(source[table_name]):
            broadcast_tables[table_name] = F.broadcast(source[table_name])
            header_columns.append(join_key)
            deferred_columns += attributes
        else:
            header_columns += attributes

    headers = orders(source, *header_columns).select(
        "orderid", F.struct(header_columns).alias("header")
    )
    lines_and_headers = union_by_name(
        [
            lines.join(skewed_orders, "orderid", "left").select(
                *_LINE_COLUMN_MAP, split_key
            ),
            headers.join(order_splits, "orderid", "left"),
        ]
    )
    # The window reuses the range partitioning, and its sort orders the rows within each partition.
    order_window = Window.partitionBy("orderid", "part").orderBy("productid")
    matched_headers = F.collect_list("header").over(
        order_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    enriched_lines = (
        lines_and_headers.repartitionByRange("orderid", "part")
        .withColumn("found", matched_headers)
        .filter(F.col("header").isNull())
    )
    sorted_lines = with_amounts(
        enriched_lines.select(*_LINE_COLUMN_MAP, F.inline("found"))
    )
    return with_order_attributes(
        sorted_lines, replacing(source, **broadcast_tables), *deferred_columns
    ).select(FACT.columns)


def fact_with_late_customer_join(source: Source) -> DataFrame:
    """Build :func:`fact` with the customer join last, which shuffles less when many orders have at most one line."""
    lines = with_order_attributes(order_lines(source), source, *FACT.columns)
    return with_amounts(lines).select(FACT.columns)


def analysis_view(source: Source, selection: Selection = UNFILTERED) -> DataFrame:
    """Build the selected fact rows directly from the source, with product and category names and stock levels."""
    return order_lines(source, *VIEW_COLUMNS, selection=selection).select(VIEW_COLUMNS)


def products(source: Source) -> DataFrame:
    """Return all products with model column names, including those with no matching category."""
    return _rename_columns(source["products"], _PRODUCT_COLUMN_MAP)


def categories(source: Source) -> DataFrame:
    """Return all categories with model column names."""
    return _rename_columns(source["categories"], _CATEGORY_COLUMN_MAP)


def product_dim(source: Source) -> DataFrame:
    """Build the product dimension: one row per product with a matching category, including the category columns."""
    return (
        products(source)
        .join(categories(source), "categoryid")
        .select(PRODUCT_DIM.columns)
    )


def suppliers_dim(source: Source) -> DataFrame:
    """Build the supplier dimension: one row per supplier, with or without products."""
    suppliers = _rename_columns(
        source["suppliers"], {"supplierid": "supplier_id", **_COMPANY_COLUMN_MAP}
    )
    return suppliers.select(SUPPLIERS_DIM.columns)


def star_table(source: Source, table: StarTable) -> DataFrame:
    """Build the given fact or dimension table."""
    builders = {FACT: fact, PRODUCT_DIM: product_dim, SUPPLIERS_DIM: suppliers_dim}
    return builders[table](source)


def with_order_changes_applied(source: Source) -> Source:
    """Return the source with the full ``order_changes`` feed applied to its order headers."""
    headers = apply_changes(
        source["order_headers"], source["order_changes"], "order_id"
    )
    return replacing(source, order_headers=headers)


def lines_for_orders(source: Source, order_keys: DataFrame) -> DataFrame:
    """Return the ``order_details`` rows whose ``order_id`` appears in ``order_keys``.

    When ``order_keys`` is backed by small files, all other lines are filtered out at the scan, before any shuffle.
    """
    return join_grouped(
        source["order_details"],
        order_keys.select("order_id").distinct(),
        ["order_id"],
        "left_semi",
    )
