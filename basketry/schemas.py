"""Declared schemas, column widths and CSV layout of the purchase data."""

from __future__ import annotations

from pyspark.sql import types as T

# Header line of a purchase CSV file, in its declared column order.
CSV_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]
CSV_HEADER = ",".join(CSV_COLUMNS)

# Our column names for the eight CSV fields, in the same order.
FIELDS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
]

# Stored text widths (characters) of the purchases table.
WIDTHS = {
    "invoice_no": 10,
    "stock_code": 20,
    "description": 70,
    "customer_id": 10,
    "country": 30,
}

# Cells the CSV reader treats as missing (exact, case-sensitive, untrimmed).
MISSING_TOKENS = ["", "NA", "N/A", "NULL", "null", "NaN", "nan"]

# Scale of the stored unit price.
PRICE_TYPE = T.DecimalType(18, 4)

RAW_TEXT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in FIELDS])

PURCHASES_SCHEMA = T.StructType(
    [
        T.StructField("purchase_id", T.LongType(), False),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("unit_price", PRICE_TYPE),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

POSITIVE_REVIEWS_SCHEMA = T.StructType(
    [
        T.StructField("cid", T.StringType()),
        T.StructField("positive_review", T.IntegerType()),
    ]
)

METRIC_SCHEMA = T.StructType(
    [
        T.StructField("cid", T.StringType()),
        T.StructField("amount_spent", T.DecimalType(38, 4)),
        T.StructField("review_score", T.LongType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("insert_date", T.DateType()),
    ]
)


def purchase_column_list(text_type: str = "VARCHAR", with_id: bool = True) -> str:
    """Column list of a relational purchases table, text bounded by the stored widths.

    ``text_type`` is the database's bounded text type: VARCHAR for most, CLOB
    for embedded Derby, where Spark binds null strings as CLOB.
    """
    kinds = {
        "purchase_id": "BIGINT",
        "quantity": "INTEGER",
        "invoice_date": "TIMESTAMP",
        "unit_price": "DECIMAL(18,4)",
        **{c: f"{text_type}({w})" for c, w in WIDTHS.items()},
    }
    names = PURCHASES_SCHEMA.fieldNames() if with_id else FIELDS
    return ", ".join(f"{name} {kinds[name]}" for name in names)
