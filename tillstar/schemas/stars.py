"""Table definitions for the sales and returns star schemas: columns, keys and file layout."""

from __future__ import annotations

from dataclasses import dataclass

from tillstar.schemas import Schema
from tillstar.schemas.inputs import RETURNS_FACT


@dataclass(frozen=True)
class Table:
    """Definition of a warehouse table whose first column is its primary key.

    File layout is used in place of indexes. Rows are sorted by ``sort_by`` to enable data skipping
    with Parquet statistics, ``bloom_filters`` speed up point lookups on other columns, and
    ``by_month`` partitions the table by ``month_key=yyyyMM``. SQL queries can also reference the
    table as ``alias``, which exposes its leading columns under the names in ``alias_columns``.
    """

    name: str
    schema: Schema
    sort_by: tuple[str, ...]
    bloom_filters: tuple[str, ...] = ()
    by_month: bool = False
    alias: str | None = None
    alias_columns: tuple[str, ...] = ()


CUSTOMER_DIM = Table(
    "customer_dim",
    {
        "customer_key": "bigint",
        "customer_id_original": "bigint",
        "country": "string",
        "customer_total_quantity": "bigint",
        "customer_total_sales": "double",
        "invoice_count": "bigint",
        "first_purchase_date": "timestamp_ntz",
        "last_purchase_date": "timestamp_ntz",
    },
    sort_by=("country", "customer_key"),
    alias="CustomerDim",
    alias_columns=("CustomerKey", "CustomerIDOriginal", "Country"),
)
PRODUCT_DIM = Table(
    "product_dim",
    {
        "product_key": "bigint",
        "stock_code": "string",
        "description": "string",
        "category": "string",
        "product_total_quantity": "bigint",
        "product_total_sales": "double",
        "distinct_invoices": "bigint",
        "first_sale_date": "timestamp_ntz",
        "last_sale_date": "timestamp_ntz",
    },
    sort_by=("category", "product_key"),
    alias="ProductDim",
    alias_columns=("ProductKey", "StockCode", "Description", "Category"),
)
TIME_DIM = Table(
    "time_dim",
    {
        "date_key": "int",
        "date": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "month_name": "string",
        "day": "int",
        "day_of_week": "int",
        "is_weekend": "int",
    },
    sort_by=("date_key",),
    alias="TimeDim",
    alias_columns=(
        "DateKey",
        "Date",
        "Year",
        "Quarter",
        "Month",
        "MonthName",
        "Day",
        "DayOfWeek",
        "IsWeekend",
    ),
)
SALES_FACT = Table(
    "sales_fact",
    {
        "fact_id": "bigint",
        "invoice_no": "string",
        "product_key": "bigint",
        "customer_key": "bigint",
        "date_key": "int",
        "quantity": "bigint",
        "unit_price": "double",
        "total_sales": "double",
        "country": "string",
    },
    sort_by=("date_key", "customer_key", "product_key"),
    bloom_filters=("customer_key", "product_key"),
    by_month=True,
    alias="SalesFact",
    alias_columns=(
        "FactID",
        "InvoiceNo",
        "ProductKey",
        "CustomerKey",
        "DateKey",
        "Quantity",
        "UnitPrice",
        "TotalSales",
        "Country",
    ),
)
SALES_STAR = (CUSTOMER_DIM, PRODUCT_DIM, TIME_DIM, SALES_FACT)

DIM_DATE = Table(
    "dim_date",
    {
        "date_key": "int",
        "full_date": "date",
        "day": "int",
        "month": "int",
        "month_name": "string",
        "quarter": "int",
        "year": "int",
        "week_of_year": "int",
        "day_of_week": "int",
        "is_weekend": "int",
    },
    sort_by=("date_key",),
    alias="DimDate",
)
DIM_GEOGRAPHY = Table(
    "dim_geography",
    {"geography_key": "bigint", "country": "string", "region": "string"},
    sort_by=("geography_key",),
    alias="DimGeography",
)
DIM_PRODUCT = Table(
    "dim_product",
    {
        "product_key": "bigint",
        "stock_code": "string",
        "description": "string",
        "category": "string",
        "subcategory": "string",
        "unit_of_measure": "string",
        "first_sale_date_key": "int",
        "is_active": "int",
    },
    sort_by=("category", "product_key"),
    alias="DimProduct",
)
DIM_CUSTOMER = Table(
    "dim_customer",
    {
        "customer_key": "bigint",
        "customer_id": "bigint",
        "customer_name": "string",
        "gender": "string",
        "birth_year": "int",
        "geography_key": "bigint",
        "customer_since_date_key": "int",
        "segment": "string",
    },
    sort_by=("geography_key", "customer_key"),
    alias="DimCustomer",
)
FACT_SALES = Table(
    "fact_sales",
    RETURNS_FACT,
    sort_by=("date_key", "customer_key", "product_key"),
    bloom_filters=("customer_key", "product_key"),
    by_month=True,
    alias="FactSales",
)
RETURNS_STAR = (DIM_DATE, DIM_GEOGRAPHY, DIM_PRODUCT, DIM_CUSTOMER, FACT_SALES)
