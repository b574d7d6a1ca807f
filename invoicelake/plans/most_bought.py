"""The most-bought product: largest exact sum of quantity, with its catalogue price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoicelake.functions.json_codec import most_bought_json
from invoicelake.operators.aggregates import quantity_by_product
from invoicelake.operators.ranking import top_product


def most_bought_product(items: DataFrame, catalogue: DataFrame) -> DataFrame:
    """At most one row: ``productname, price, total_quantity``.

    Plan: partial + final hash aggregate per name, a per-partition top-1 merged
    once (``TakeOrderedAndProject``), then the single winning row broadcast
    into the catalogue scan.  The winner is chosen before the join, so a winner
    missing from the catalogue gives zero rows, never the runner-up.
    """
    winner = top_product(quantity_by_product(items))
    return (
        catalogue.select("productname", "price")
        .join(F.broadcast(winner), "productname")
        .select("productname", "price", "total_quantity")
    )


def most_bought_to_json(result: DataFrame) -> DataFrame:
    """The reply document for each row of ``most_bought_product``: one ``body`` column."""
    return result.select(most_bought_json(F.col("productname"), F.col("price"), F.col("total_quantity")).alias("body"))


# Reference SQL (DuckDB, over the input tables).
MOST_BOUGHT_PRODUCT_SQL = """
WITH totals AS (
  SELECT productname, CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS total_quantity
  FROM invoice_item WHERE productname IS NOT NULL GROUP BY productname
), winner AS (
  SELECT * FROM totals ORDER BY total_quantity DESC, productname LIMIT 1
)
SELECT w.productname, c.price, w.total_quantity FROM winner w JOIN catalogue c ON c.productname = w.productname
"""
