"""Data-quality reports over delivered bodies and stored line items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoicelake.functions.calendar import receipt_hour
from invoicelake.operators.joins import join_small


def repeated_invoice_bodies(bodies: DataFrame) -> DataFrame:
    """Bodies delivered two or more times byte for byte: ``body, copies, first_seq, last_seq``.

    Copies are found on a SHA-256 digest, so the first shuffle carries 32
    bytes per body; only rows of repeated digests are read again for their
    text, joined against the (counted) set of repeated digests.
    """
    digested = bodies.select("invoice_seq", "body", F.sha2(F.col("body"), 256).alias("_digest"))
    repeats = (
        digested.groupBy("_digest")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("invoice_seq").alias("first_seq"),
            F.max("invoice_seq").alias("last_seq"),
        )
        .where(F.col("copies") >= F.lit(2))
    )
    firsts = digested.select(F.col("invoice_seq").alias("first_seq"), "body", "_digest")
    return join_small(firsts, repeats, ["_digest", "first_seq"]).select("body", "copies", "first_seq", "last_seq")


def late_arrivals(bodies: DataFrame) -> DataFrame:
    """Rows delivered in a batch after their receipt hour, with the delay in hours."""
    hour = receipt_hour(F.col("received_at"))
    return (
        bodies.select("invoice_seq", "batch_id", "received_at", (F.col("batch_id") - hour).alias("delay_hours"))
        .where(F.col("delay_hours") > F.lit(0))
    )


def nonpositive_quantity_lines(items: DataFrame) -> DataFrame:
    """Stored lines whose quantity is null, zero or negative, as stored."""
    return items.where(F.col("quantity").isNull() | (F.col("quantity") <= F.lit(0))).select(
        "id", "productname", "quantity", "batch_id"
    )


def reject_counts(parsed: DataFrame) -> DataFrame:
    """``batch_id, error, invoices``: rejected invoices per batch and code."""
    return (
        parsed.where(F.col("error").isNotNull())
        .groupBy("batch_id", "error")
        .agg(F.count(F.lit(1)).alias("invoices"))
    )


def batch_summary(parsed: DataFrame) -> DataFrame:
    """Per batch: invoices, accepted, rejected, accepted lines and their total quantity."""
    ok = F.col("error").isNull()
    qty = F.aggregate(F.col("items"), F.lit(0).cast("long"), lambda acc, x: acc + x["quantity"].cast("long"))
    return parsed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count(F.when(ok, F.lit(1))).alias("accepted"),
        F.count(F.when(~ok, F.lit(1))).alias("rejected"),
        F.coalesce(F.sum(F.when(ok, F.size("items").cast("long"))), F.lit(0).cast("long")).alias("lines"),
        F.coalesce(F.sum(F.when(ok, qty)), F.lit(0).cast("long")).alias("total_quantity"),
    )


# Reference SQL (DuckDB, over the input tables).
REPEATED_INVOICE_BODIES_SQL = """
SELECT body, count(*) AS copies, min(invoice_seq) AS first_seq, max(invoice_seq) AS last_seq
FROM invoice_body GROUP BY body HAVING count(*) >= 2
"""

LATE_ARRIVALS_SQL = """
WITH h AS (
  SELECT invoice_seq, batch_id, received_at,
         CAST(floor((epoch_us(received_at) - epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00')) / 3600000000) AS BIGINT) AS hour
  FROM invoice_body
)
SELECT invoice_seq, batch_id, received_at, batch_id - hour AS delay_hours FROM h WHERE batch_id > hour
"""

NONPOSITIVE_QUANTITY_LINES_SQL = """
SELECT id, productname, quantity, batch_id FROM invoice_item WHERE quantity IS NULL OR quantity <= 0
"""
