"""Quantity totals over stored line items.

Every total is an exact 64-bit sum in which a null quantity adds 0; rows with a
null product name are left out.  Grouping uses Spark's partial aggregation, so
each task combines its own rows before the shuffle and a product holding a
large share of all rows costs one row per task, not one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from invoicelake.functions.calendar import batch_day


def _named(items: DataFrame) -> DataFrame:
    return items.where(F.col("productname").isNotNull())


def _qty():
    return F.coalesce(F.col("quantity").cast("long"), F.lit(0).cast("long"))


def quantity_by_product(items: DataFrame) -> DataFrame:
    """``productname, total_quantity, lines`` per exact non-null name."""
    return _named(items).groupBy("productname").agg(
        F.sum(_qty()).alias("total_quantity"), F.count(F.lit(1)).alias("lines")
    )


def quantity_by_product_and_batch(items: DataFrame) -> DataFrame:
    """``productname, batch_id, total_quantity, lines`` per name and batch."""
    return _named(items).groupBy("productname", "batch_id").agg(
        F.sum(_qty()).alias("total_quantity"), F.count(F.lit(1)).alias("lines")
    )


def daily_product_quantity(items: DataFrame) -> DataFrame:
    """``day, productname, total_quantity, lines``; a batch's day is its UTC date."""
    return (
        _named(items)
        .withColumn("day", batch_day(F.col("batch_id")))
        .groupBy("day", "productname")
        .agg(F.sum(_qty()).alias("total_quantity"), F.count(F.lit(1)).alias("lines"))
    )


def running_quantity_by_batch(items: DataFrame) -> DataFrame:
    """``productname, batch_id, batch_quantity, running_quantity``.

    The running sum is a window over one product's batch totals, so a task
    holds at most one row per batch of a product, however many lines it has.
    """
    per_batch = _named(items).groupBy("productname", "batch_id").agg(F.sum(_qty()).alias("batch_quantity"))
    w = Window.partitionBy("productname").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return per_batch.withColumn("running_quantity", F.sum("batch_quantity").over(w))


def product_first_last_seen(items: DataFrame) -> DataFrame:
    """``productname, first_batch, last_batch, batches`` (distinct batch count)."""
    per_batch = _named(items).select("productname", "batch_id").distinct()
    return per_batch.groupBy("productname").agg(
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
        F.count(F.lit(1)).alias("batches"),
    )


def product_share(items: DataFrame) -> DataFrame:
    """``productname, total_quantity, share``; share is null when the grand total is 0.

    The grand total is a scalar subquery evaluated once, not a join.
    """
    totals = quantity_by_product(items).select("productname", "total_quantity")
    grand = totals.agg(F.sum("total_quantity")).scalar()
    return totals.withColumn(
        "share",
        F.when(grand != F.lit(0), F.col("total_quantity").cast("double") / grand.cast("double")),
    )


# Reference SQL (DuckDB, over the input tables) for the reports above.
QUANTITY_BY_PRODUCT_SQL = """
SELECT productname, CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS total_quantity, count(*) AS lines
FROM invoice_item WHERE productname IS NOT NULL GROUP BY productname
"""

QUANTITY_BY_PRODUCT_AND_BATCH_SQL = """
SELECT productname, batch_id, CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS total_quantity, count(*) AS lines
FROM invoice_item WHERE productname IS NOT NULL GROUP BY productname, batch_id
"""

DAILY_PRODUCT_QUANTITY_SQL = """
SELECT CAST(DATE '2026-01-01' + CAST(floor(batch_id / 24) AS INTEGER) AS DATE) AS day, productname,
       CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS total_quantity, count(*) AS lines
FROM invoice_item WHERE productname IS NOT NULL GROUP BY 1, 2
"""

RUNNING_QUANTITY_BY_BATCH_SQL = """
WITH per AS (
  SELECT productname, batch_id, CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS batch_quantity
  FROM invoice_item WHERE productname IS NOT NULL GROUP BY productname, batch_id
)
SELECT productname, batch_id, batch_quantity,
       CAST(sum(batch_quantity) OVER (PARTITION BY productname ORDER BY batch_id) AS BIGINT) AS running_quantity
FROM per
"""

PRODUCT_FIRST_LAST_SEEN_SQL = """
SELECT productname, min(batch_id) AS first_batch, max(batch_id) AS last_batch, count(DISTINCT batch_id) AS batches
FROM invoice_item WHERE productname IS NOT NULL GROUP BY productname
"""

PRODUCT_SHARE_SQL = """
WITH t AS (
  SELECT productname, CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS total_quantity
  FROM invoice_item WHERE productname IS NOT NULL GROUP BY productname
), g AS (SELECT sum(total_quantity) AS grand FROM t)
SELECT productname, total_quantity,
       CASE WHEN grand = 0 THEN NULL ELSE CAST(total_quantity AS DOUBLE) / CAST(grand AS DOUBLE) END AS share
FROM t, g
"""

MONTHLY_LINE_ITEMS_SQL = """
SELECT CAST(date_trunc('month', TIMESTAMP '2026-01-01' + to_hours(batch_id)) AS DATE) AS month, productname,
       CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS total_quantity, count(*) AS lines,
       month < DATE '2026-06-01' AS archived
FROM invoice_item WHERE productname IS NOT NULL GROUP BY ALL
"""
