"""Spark schemas of the invoice documents, the input tables and the stores."""

from __future__ import annotations

from pyspark.sql import types as T

PRODUCT = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("price", T.DoubleType())]
)
ITEM = T.StructType(
    [T.StructField("productJSON", PRODUCT), T.StructField("quantity", T.IntegerType())]
)
ITEMS = T.ArrayType(ITEM)

# The document shape used while parsing JSON text: numbers are kept as their
# text so that "3", 2.7 and "1.5" can be coerced the way the service does, and a
# corrupt-record column catches text that is not an invoice object.
CORRUPT_COLUMN = "_corrupt"
RAW_ITEMS_DDL = (
    "items array<struct<productJSON: struct<name: string, price: string>, "
    "quantity: string>>, " + CORRUPT_COLUMN + " string"
)

INVOICE_BODY = T.StructType(
    [
        T.StructField("invoice_seq", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)
INVOICE_DOC = T.StructType(
    [
        T.StructField("invoice_seq", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("items", ITEMS),
    ]
)
INVOICE_ITEM = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("productname", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
PRODUCT_WRITE = T.StructType(
    [
        T.StructField("productname", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("invoice_seq", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)
CATALOGUE = T.StructType(
    [T.StructField("productname", T.StringType()), T.StructField("price", T.DoubleType())]
)

TABLES = {
    "invoice_body": INVOICE_BODY,
    "invoice_doc": INVOICE_DOC,
    "shop_order": INVOICE_DOC,
    "invoice_item": INVOICE_ITEM,
    "product_write": PRODUCT_WRITE,
    "catalogue": CATALOGUE,
}

# Text lines as delivered: one JSON document per line.
TEXT_LINE = T.StructType([T.StructField("value", T.StringType())])
