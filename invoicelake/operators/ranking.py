"""Ordering products by quantity bought: ranks, top-k, the winner."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from invoicelake.operators.sequence import with_row_number

# Largest total first, then the smallest name in code-point order (UTF-8 byte
# order is code-point order, which is how Spark compares strings).
def rank_order() -> list:
    return [F.col("total_quantity").desc(), F.col("productname").asc()]


def rank_products(totals: DataFrame) -> DataFrame:
    """``rank, productname, total_quantity`` for every product, ranks 1..n without gaps."""
    ranked = with_row_number(totals.select("productname", "total_quantity"), rank_order(), "rank")
    return ranked.select(F.col("rank").cast("int"), "productname", "total_quantity").orderBy("rank")


def top_products(totals: DataFrame, k: int) -> DataFrame:
    """The first ``k`` products, planned as a per-partition top-k and one merge."""
    return totals.orderBy(*rank_order()).limit(k)


def top_product(totals: DataFrame) -> DataFrame:
    """At most one row: the product with the largest total; none when there are no totals."""
    return top_products(totals, 1).select("productname", "total_quantity")


def top_k_products(totals: DataFrame, catalogue: DataFrame, k: int = 10) -> DataFrame:
    """``rank, productname, total_quantity, price`` of the ``k`` first products.

    The price comes from the catalogue by exact name and is null for a name the
    catalogue lacks.  The k rows are broadcast into the catalogue scan; the
    outer join that keeps unmatched rows then only sees k rows per side.
    """
    top = top_products(totals.select("productname", "total_quantity"), k).withColumn(
        "rank", F.row_number().over(Window.orderBy(*rank_order()))
    )
    prices = catalogue.select("productname", "price").join(F.broadcast(top.select("productname")), "productname")
    return (
        top.join(prices, "productname", "left")
        .select(F.col("rank").cast("int"), "productname", "total_quantity", "price")
        .orderBy("rank")
    )


def most_bought_per_batch(items: DataFrame) -> DataFrame:
    """``batch_id, productname, total_quantity`` of each batch's most-bought product.

    The winner of a batch is the minimum of ``(-total, name)``: a hash
    aggregate, not a sort of each batch.
    """
    per = (
        items.where(F.col("productname").isNotNull())
        .groupBy("batch_id", "productname")
        .agg(F.sum(F.coalesce(F.col("quantity").cast("long"), F.lit(0).cast("long"))).alias("total_quantity"))
    )
    best = per.groupBy("batch_id").agg(
        F.min(F.struct((-F.col("total_quantity")).alias("neg"), F.col("productname").alias("name"))).alias("w")
    )
    return best.select("batch_id", F.col("w.name").alias("productname"), (-F.col("w.neg")).alias("total_quantity"))


# Reference SQL (DuckDB, over the input tables).
_TOTALS_CTE = """
WITH totals AS (
  SELECT productname, CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS total_quantity
  FROM invoice_item WHERE productname IS NOT NULL GROUP BY productname
)
"""

RANK_PRODUCTS_SQL = _TOTALS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY total_quantity DESC, productname) AS INTEGER) AS rank,
       productname, total_quantity
FROM totals ORDER BY rank
"""

TOP_PRODUCT_SQL = _TOTALS_CTE + """
SELECT productname, total_quantity FROM totals ORDER BY total_quantity DESC, productname LIMIT 1
"""

TOP_K_PRODUCTS_SQL = _TOTALS_CTE + """
, top AS (
  SELECT CAST(row_number() OVER (ORDER BY total_quantity DESC, productname) AS INTEGER) AS rank,
         productname, total_quantity
  FROM totals ORDER BY total_quantity DESC, productname LIMIT 10
)
SELECT rank, top.productname, total_quantity, c.price
FROM top LEFT JOIN catalogue c ON c.productname = top.productname ORDER BY rank
"""

MOST_BOUGHT_PER_BATCH_SQL = """
WITH per AS (
  SELECT batch_id, productname, CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS total_quantity
  FROM invoice_item WHERE productname IS NOT NULL GROUP BY batch_id, productname
)
SELECT batch_id, productname, total_quantity FROM per
QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY total_quantity DESC, productname) = 1
"""
