"""Schema definitions for the source tables and the star schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
COUNT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
PRICE = DecimalType(12, 2)
RATE = DecimalType(3, 2)
# Enough precision and scale for any price * quantity * rate, so amounts are never rounded.
MONEY = DecimalType(26, 4)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ORDER_FIELDS = dict(
    order_id=ID,
    customer_id=TEXT,
    employee_id=ID,
    order_date=DATE,
    shipped_date=DATE,
    ship_via=ID,
)
_PRODUCT_FIELDS = dict(
    product_id=ID,
    product_name=TEXT,
    supplier_id=ID,
    category_id=ID,
    unit_price=PRICE,
    units_in_stock=COUNT,
    units_on_order=COUNT,
)
_COMPANY_FIELDS = dict(
    company_name=TEXT, contact_name=TEXT, contact_title=TEXT, city=TEXT, country=TEXT
)
_CHANGE_FIELDS = dict(
    change_id=ID, change_op=TEXT, changed_at=TIMESTAMP, received_at=TIMESTAMP
)

# Order database tables. The first column of each is its key, which is unique except in order_details.
ORDER_DATABASE = {
    "order_details": _schema(
        order_id=ID, product_id=ID, unit_price=PRICE, quantity=COUNT, discount=RATE
    ),
    "order_headers": _schema(**_ORDER_FIELDS),
    "customers": _schema(customer_id=TEXT, **_COMPANY_FIELDS),
    "employees": _schema(
        employee_id=ID,
        last_name=TEXT,
        first_name=TEXT,
        title=TEXT,
        hire_date=DATE,
        city=TEXT,
    ),
    "shippers": _schema(shipper_id=ID, company_name=TEXT),
    "products": _schema(**_PRODUCT_FIELDS),
    "categories": _schema(category_id=ID, category_name=TEXT, description=TEXT),
    "suppliers": _schema(supplier_id=ID, **_COMPANY_FIELDS),
}

# All source tables: the order database plus change feeds, archived flat files and filter presets.
SOURCE_TABLES = {
    **ORDER_DATABASE,
    "order_changes": _schema(**_CHANGE_FIELDS, **_ORDER_FIELDS),
    "product_changes": _schema(**_CHANGE_FIELDS, **_PRODUCT_FIELDS),
    "archive_records": _schema(
        record_id=ID, file_name=TEXT, record_no=COUNT, csv_text=TEXT
    ),
    "filter_presets": _schema(
        preset_id=ID,
        category_name=TEXT,
        product_name=TEXT,
        country=TEXT,
        city=TEXT,
        title=TEXT,
        employee_name=TEXT,
        start_date=DATE,
        end_date=DATE,
    ),
}


@dataclass(frozen=True)
class StarTable:
    """A warehouse table definition. Each field is a (column name, data type, staging CSV header) tuple."""

    name: str
    sort_key: tuple[str, ...]
    fields: tuple[tuple[str, DataType, str], ...]

    @property
    def columns(self) -> list[str]:
        return [name for name, _, _ in self.fields]

    @property
    def headers(self) -> list[str]:
        return [header for _, _, header in self.fields]

    @property
    def schema(self) -> StructType:
        return _schema(**{name: data_type for name, data_type, _ in self.fields})


FACT = StarTable(
    name="order_details_fact",
    sort_key=("orderid", "productid"),
    fields=(
        ("orderid", ID, "OrderID"),
        ("productid", ID, "ProductID"),
        ("unitprice", PRICE, "UnitPrice"),
        ("quantity", COUNT, "Quantity"),
        ("discount_pct", RATE, "Discount (%)"),
        ("orderdate", DATE, "OrderDate"),
        ("shippeddate", DATE, "ShippedDate"),
        ("companyname", TEXT, "CompanyName"),
        ("contactname", TEXT, "ContactName"),
        ("contacttitle", TEXT, "ContactTitle"),
        ("city", TEXT, "City"),
        ("country", TEXT, "Country"),
        ("lastname", TEXT, "LastName"),
        ("employeename", TEXT, "Employee Name"),
        ("title", TEXT, "Title"),
        ("hiredate", DATE, "HireDate"),
        ("employeecity", TEXT, "City.1"),
        ("shippingcompany", TEXT, "Shipping Company"),
        ("grossrevenue", MONEY, "Gross Revenue"),
        ("discountamount", MONEY, "Discount ($)"),
        ("netrevenue", MONEY, "Net Revenue"),
        ("daystoship", COUNT, "Days to Ship"),
    ),
)

PRODUCT_DIM = StarTable(
    name="product_dim",
    sort_key=("productid",),
    fields=(
        ("categoryid", ID, "CategoryID"),
        ("categoryname", TEXT, "Category Name"),
        ("description", TEXT, "Description"),
        ("productid", ID, "ProductID"),
        ("productname", TEXT, "Product Name"),
        ("supplierid", ID, "SupplierID"),
        ("unitprice", PRICE, "UnitPrice"),
        ("unitsinstock", COUNT, "UnitsInStock"),
        ("unitsonorder", COUNT, "UnitsOnOrder"),
    ),
)

SUPPLIERS_DIM = StarTable(
    name="suppliers_dim",
    sort_key=("supplierid",),
    fields=(
        ("supplierid", ID, "SupplierID"),
        ("companyname", TEXT, "CompanyName"),
        ("contactname", TEXT, "ContactName"),
        ("contacttitle", TEXT, "ContactTitle"),
        ("city", TEXT, "City"),
        ("country", TEXT, "Country"),
    ),
)

STAR_TABLES = (FACT, PRODUCT_DIM, SUPPLIERS_DIM)

# Partition column added to the stored fact table: the order month as yyyymm, or 0 if the order date is null.
MONTH_PARTITION = "ordermonth"

LINES_VIEW = "v_order_lines"
ANALYSIS_VIEW = "v_order_details"
VIEW_PRODUCT_COLUMNS = ["categoryname", "productname", "unitsinstock", "unitsonorder"]
VIEW_COLUMNS = [*FACT.columns, *VIEW_PRODUCT_COLUMNS]
