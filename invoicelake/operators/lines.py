"""Typed invoices to invoice lines, product writes and stored line items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoicelake.functions import ids, validation


def with_typed_error(invoices: DataFrame) -> DataFrame:
    """Add ``error``: the first fault that stops a typed invoice being recorded, or null."""
    return invoices.withColumn("error", validation.typed_error(F.col("items")))


def validate_typed_invoices(invoices: DataFrame) -> DataFrame:
    """The rejected typed invoices: ``invoice_seq, batch_id, error``."""
    return with_typed_error(invoices).where(F.col("error").isNotNull()).select("invoice_seq", "batch_id", "error")


def accepted_invoices(invoices: DataFrame) -> DataFrame:
    """Typed invoices that can be recorded, with null prices as 0.0 and null quantities as 0."""
    return (
        with_typed_error(invoices)
        .where(F.col("error").isNull())
        .withColumn("items", validation.fill_item_defaults(F.col("items")))
        .drop("error")
    )


def explode_invoice_lines(invoices: DataFrame) -> DataFrame:
    """One row per element of a non-null ``items`` array, raw values and nulls kept."""
    return invoices.select(
        "invoice_seq", "batch_id", F.posexplode("items").alias("pos", "item")
    ).select(
        "invoice_seq",
        "batch_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("item.productJSON.name").alias("name"),
        F.col("item.productJSON.price").alias("price"),
        F.col("item.quantity").alias("quantity"),
    )


def invoice_lines(accepted: DataFrame) -> DataFrame:
    """Lines of accepted (already defaulted) invoices.

    Columns ``invoice_seq, batch_id, pos, productname, price, quantity``; an
    empty invoice gives no line, equal lines stay separate rows.
    """
    return accepted.select(
        "invoice_seq", "batch_id", F.posexplode("items").alias("pos", "item")
    ).select(
        "invoice_seq",
        "batch_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("item.productJSON.name").alias("productname"),
        F.col("item.productJSON.price").alias("price"),
        F.col("item.quantity").alias("quantity"),
    )


def extract_products(lines: DataFrame) -> DataFrame:
    """The product write each line causes: exact name and price, duplicates kept."""
    return lines.select("invoice_seq", "pos", "batch_id", "productname", "price")


def extract_line_quantities(lines: DataFrame) -> DataFrame:
    """The stored line each line causes: exact name and quantity, price dropped."""
    return lines.select("invoice_seq", "pos", "batch_id", "productname", "quantity")


def assign_item_ids(lines: DataFrame, random: bool = False) -> DataFrame:
    """Add ``id``: reproducible from ``(batch_id, invoice_seq, pos)``, or random on request."""
    new_id = ids.random_line_id() if random else ids.line_id(F.col("batch_id"), F.col("invoice_seq"), F.col("pos"))
    return lines.withColumn("id", new_id)


# Reference SQL (DuckDB, over the input tables).  The prelude flattens every
# invoice, finds its first fault and keeps the lines of accepted invoices.
RAW_LINES_CTE = """
WITH raw_lines AS (
  SELECT invoice_seq, batch_id, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS pos, unnest(items) AS item
  FROM invoice_doc
)
"""

TYPED_LINES_CTE = RAW_LINES_CTE + """
, flags AS (
  SELECT invoice_seq,
         bool_or(item IS NULL) AS null_item,
         bool_or(item IS NOT NULL AND item.productJSON IS NULL) AS missing_product,
         bool_or(item.productJSON IS NOT NULL AND (item.productJSON.name IS NULL OR item.productJSON.name = ''))
           AS missing_name
  FROM raw_lines GROUP BY invoice_seq
), checked AS (
  SELECT d.invoice_seq, d.batch_id, d.items,
         CASE WHEN d.items IS NULL THEN 'null_items'
              WHEN f.null_item THEN 'null_item'
              WHEN f.missing_product THEN 'missing_product'
              WHEN f.missing_name THEN 'missing_name' END AS error
  FROM invoice_doc d LEFT JOIN flags f USING (invoice_seq)
), lines AS (
  SELECT r.invoice_seq, r.batch_id, r.pos, r.item.productJSON.name AS productname,
         coalesce(r.item.productJSON.price, 0.0) AS price, coalesce(r.item.quantity, 0) AS quantity
  FROM raw_lines r JOIN checked c USING (invoice_seq) WHERE c.error IS NULL
), identified AS (
  SELECT *, md5(concat_ws(':', batch_id, invoice_seq, pos)) AS h FROM lines
), with_ids AS (
  SELECT invoice_seq, batch_id, pos, productname, price, quantity,
         substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-3' || substr(h, 14, 3) || '-'
         || substr('89ab', ((strpos('0123456789abcdef', substr(h, 17, 1)) - 1) % 4) + 1, 1)
         || substr(h, 18, 3) || '-' || substr(h, 21, 12) AS id
  FROM identified
)
"""

VALIDATE_TYPED_INVOICES_SQL = TYPED_LINES_CTE + """
SELECT invoice_seq, batch_id, error FROM checked WHERE error IS NOT NULL
"""

EXPLODE_INVOICE_LINES_SQL = RAW_LINES_CTE + """
SELECT invoice_seq, batch_id, pos, item.productJSON.name AS name, item.productJSON.price AS price,
       item.quantity AS quantity
FROM raw_lines
"""

EXTRACT_PRODUCTS_SQL = TYPED_LINES_CTE + """
SELECT invoice_seq, pos, batch_id, productname, price FROM lines
"""

EXTRACT_LINE_QUANTITIES_SQL = TYPED_LINES_CTE + """
SELECT invoice_seq, pos, batch_id, productname, quantity FROM lines
"""

ASSIGN_ITEM_IDS_SQL = TYPED_LINES_CTE + """
SELECT invoice_seq, pos, batch_id, id FROM with_ids
"""

APPEND_INVOICE_ITEMS_SQL = TYPED_LINES_CTE + """
SELECT id, batch_id, invoice_seq, pos, productname, quantity FROM with_ids
"""

RECORD_TYPED_INVOICES_SQL = TYPED_LINES_CTE + """
, last AS (
  SELECT productname, price FROM lines
  QUALIFY row_number() OVER (PARTITION BY productname ORDER BY batch_id DESC, invoice_seq DESC, pos DESC) = 1
), tot AS (
  SELECT productname, CAST(sum(quantity) AS BIGINT) AS total_quantity, count(*) AS lines FROM lines GROUP BY productname
)
SELECT productname, price, total_quantity, lines FROM last JOIN tot USING (productname)
"""

WITHDRAWN_DELIVERIES_SQL = TYPED_LINES_CTE + """
, kept AS (
  SELECT * FROM lines WHERE batch_id NOT BETWEEN 3960 AND 4127
)
SELECT productname, max_by(price, (batch_id, invoice_seq, pos)) AS price,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, count(*) AS lines
FROM kept GROUP BY productname
"""

INIT_INVOICE_STORES_SQL = TYPED_LINES_CTE + """
SELECT 'product' AS table_name, count(DISTINCT productname) AS row_count FROM lines
UNION ALL SELECT 'invoiceitem' AS table_name, count(*) AS row_count FROM lines
"""
