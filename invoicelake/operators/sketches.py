"""Approximate counts and quantiles with bounded error, computed map-side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoicelake.functions.calendar import batch_day

# HyperLogLog++ relative standard deviation: 1%, so 5% is five deviations.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/10000 of a product's rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_products(items: DataFrame) -> DataFrame:
    """One row: ``distinct_products``, an HLL++ estimate of distinct non-null names."""
    return items.agg(F.approx_count_distinct("productname", DISTINCT_RSD).cast("long").alias("distinct_products"))


def approx_distinct_products_per_day(items: DataFrame) -> DataFrame:
    """``day, distinct_products`` for every day holding at least one line."""
    return (
        items.withColumn("day", batch_day(F.col("batch_id")))
        .groupBy("day")
        .agg(F.approx_count_distinct("productname", DISTINCT_RSD).cast("long").alias("distinct_products"))
    )


def approx_quantity_quantiles(items: DataFrame) -> DataFrame:
    """``productname, rows, p50, p90`` of line quantity per name (nulls left out)."""
    known = items.where(F.col("productname").isNotNull() & F.col("quantity").isNotNull())
    q = F.percentile_approx("quantity", [0.5, 0.9], QUANTILE_ACCURACY)
    return known.groupBy("productname").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "productname", "rows", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90")
    )


def approx_heavy_hitters(items: DataFrame, share: float = 0.01) -> DataFrame:
    """``productname, est_lines`` of names in at least ``share`` of the named lines.

    Counts are exact: partial aggregation already bounds the shuffle to one
    row per name per task, and the threshold is a scalar subquery.
    """
    named = items.where(F.col("productname").isNotNull())
    n = named.agg(F.count(F.lit(1))).scalar()
    counts = named.groupBy("productname").agg(F.count(F.lit(1)).alias("est_lines"))
    return counts.where(F.col("est_lines").cast("double") >= n.cast("double") * F.lit(share))


# Reference SQL (DuckDB, over the input tables): the exact heavy hitters.
APPROX_HEAVY_HITTERS_SQL = """
WITH named AS (SELECT productname FROM invoice_item WHERE productname IS NOT NULL),
n AS (SELECT count(*) AS total FROM named)
SELECT productname, count(*) AS est_lines FROM named, n GROUP BY productname, total
HAVING count(*) >= 0.01 * total
"""
