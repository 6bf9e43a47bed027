"""Input table schemas."""

from __future__ import annotations

from collections.abc import Mapping

from tillstar.schemas import Schema

INVOICE_LINES: Schema = {
    "row_id": "bigint",
    "invoice_no": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "bigint",
    "invoice_date": "timestamp_ntz",
    "unit_price": "double",
    "customer_id": "bigint",
    "country": "string",
}
INVOICE_CELLS: Schema = {**dict.fromkeys(INVOICE_LINES, "string"), "row_id": "bigint"}
INVOICE_WORKBOOKS: Schema = {
    "workbook_id": "bigint",
    "file_name": "string",
    "file_bytes": "binary",
}

# Maps invoice worksheet headers to column names.
SHEET_HEADERS = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}
# Headers a worksheet must have to produce valid sales lines.
REQUIRED_HEADERS = ("InvoiceDate", "InvoiceNo", "Quantity", "StockCode", "UnitPrice")

RETURNS_FACT: Schema = {
    "fact_sales_key": "bigint",
    "date_key": "int",
    "product_key": "bigint",
    "customer_key": "bigint",
    "geography_key": "bigint",
    "invoice_no": "string",
    "quantity": "bigint",
    "unit_price": "double",
    "sales_amount": "double",
    "sales_amount_abs": "double",
    "is_return": "int",
    "load_timestamp": "timestamp_ntz",
}

FLOWER_SAMPLES: Schema = {
    "sample_id": "bigint",
    "sepal_length": "double",
    "sepal_width": "double",
    "petal_length": "double",
    "petal_width": "double",
    "class_name": "string",
}

DATASET_TABLES: Mapping[str, Schema] = {
    "invoice_lines": INVOICE_LINES,
    "invoice_cells": INVOICE_CELLS,
    "invoice_workbooks": INVOICE_WORKBOOKS,
    "stored_facts": RETURNS_FACT,
    "stored_products": {
        "product_key": "bigint",
        "stock_code": "string",
        "description": "string",
    },
    "stored_customers": {
        "customer_key": "bigint",
        "customer_id": "bigint",
        "geography_key": "bigint",
    },
    "stored_geographies": {"geography_key": "bigint", "country": "string"},
    "star_sales": {
        "fact_id": "bigint",
        "product_key": "bigint",
        "customer_key": "bigint",
        "date_key": "bigint",
        "quantity": "bigint",
        "unit_price": "double",
        "total_sales": "double",
    },
    "star_customers": {"customer_key": "bigint", "customer_total_quantity": "bigint"},
    "star_products": {"product_key": "bigint"},
    "star_dates": {"date_key": "bigint"},
    "flower_samples": FLOWER_SAMPLES,
    "flower_reviews": {"sample_id": "bigint", "class_code": "bigint"},
    "flower_classes": {"class_code": "bigint", "class_name": "string"},
    "grocery_baskets": {"basket_id": "bigint", "item_names": "array<string>"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<float>", "label": "int"},
}
