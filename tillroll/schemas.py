"""Column names, types and constants shared by every stage."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight fields of an invoice line as exported, in export order.
RAW_FIELDS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
]

# Raw fields that arrive as text.
TEXT_FIELDS = ["invoice_no", "stock_code", "description", "invoice_date", "customer_id", "country"]

# Header of an export file, mapped to the field names used here.
CSV_HEADER = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}

# Whole-field markers that pandas' CSV reader treats as missing by default.
# A field equal to one of them (exact case) counts as null everywhere.
NULL_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Format of the invoice time in export files, e.g. 6/2/2024 7:00.
INVOICE_TIME_FORMAT = "M/d/yyyy H:mm"

# Cleaning thresholds.
MAX_QUANTITY = 10000
CANCELLED_PREFIX = "C"

# Spend segments by lifetime value: a value above the bound joins the segment.
SEGMENT_BOUNDS = [("VIP", 5000), ("Premium", 2000), ("Regular", 500)]
DEFAULT_SEGMENT = "New"

WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

RAW_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

FACT_COLUMNS = [
    "transaction_id",
    "invoice_no",
    "customer_id",
    "product_id",
    "date_id",
    "invoice_date",
    "quantity",
    "unit_price",
    "total_amount",
]

CUSTOMER_COLUMNS = [
    "customer_id",
    "country",
    "first_purchase_date",
    "last_purchase_date",
    "total_orders",
    "lifetime_value",
]

PRODUCT_COLUMNS = ["product_id", "stock_code", "description", "unit_price"]

DATE_COLUMNS = [
    "date_id",
    "full_date",
    "year",
    "quarter",
    "month",
    "month_name",
    "week",
    "day_of_month",
    "day_of_week",
    "day_name",
    "is_weekend",
]
