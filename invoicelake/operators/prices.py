"""The product write log: latest prices, history, spread, faulty and replayed writes.

Write order is ``(batch_id, invoice_seq, pos)``; rows equal in those three are
replays of one write and act once.  A null written price counts as 0.0 where a
price is applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from invoicelake.functions.calendar import batch_day
from invoicelake.operators.sequence import with_previous

WRITE_KEY = ["batch_id", "invoice_seq", "pos"]


def _applied_price():
    return F.coalesce(F.col("price"), F.lit(0.0))


def latest_prices(writes: DataFrame) -> DataFrame:
    """``productname, price, batch_id, invoice_seq, pos`` of each name's last write.

    The maximum of ``struct(batch_id, invoice_seq, pos, price)`` per name is
    order-independent, so a batch replayed late never wins over a newer one,
    and partial aggregation keeps a hot product to one row per task.
    """
    last = writes.groupBy("productname").agg(
        F.max(F.struct(*[F.col(c) for c in WRITE_KEY], _applied_price().alias("price"))).alias("w")
    )
    return last.select("productname", "w.price", "w.batch_id", "w.invoice_seq", "w.pos")


def price_as_of_batch(writes: DataFrame, batch: int) -> DataFrame:
    """``productname, price, batch_id`` as they stood at the end of ``batch``."""
    return latest_prices(writes.where(F.col("batch_id") <= F.lit(batch))).select("productname", "price", "batch_id")


def price_history(writes: DataFrame) -> DataFrame:
    """The first write of each name and every write that changed its price.

    Columns ``productname, batch_id, invoice_seq, pos, price, previous_price``.
    The previous write is found with a lag inside batches
    (``sequence.with_previous``), so even a product written in a third of all
    rows is ordered by many tasks.  Replays are exact copies of a write: they
    follow it with the same price and so never count as a change.
    """
    w = writes.select("productname", *WRITE_KEY, _applied_price().alias("price"))
    ordered = with_previous(w, "productname", WRITE_KEY, "price", "previous_price")
    return ordered.where(F.col("previous_price").isNull() | (F.col("price") != F.col("previous_price"))).select(
        "productname", *WRITE_KEY, "price", "previous_price"
    )


def distinct_writes(writes: DataFrame) -> DataFrame:
    """One row per write position; replays dropped."""
    return writes.dropDuplicates(WRITE_KEY)


def price_stats_by_product(writes: DataFrame) -> DataFrame:
    """``productname, writes, priced_writes, min_price, max_price, avg_price`` over distinct writes."""
    return distinct_writes(writes).groupBy("productname").agg(
        F.count(F.lit(1)).alias("writes"),
        F.count("price").alias("priced_writes"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
    )


def invalid_price_writes(writes: DataFrame) -> DataFrame:
    """Distinct writes whose price is null, zero or negative."""
    bad = writes.where(F.col("price").isNull() | (F.col("price") <= F.lit(0.0)))
    return distinct_writes(bad).select(*WRITE_KEY, "productname", "price")


def replayed_product_writes(writes: DataFrame) -> DataFrame:
    """Write positions recorded two or more times, with their copy count."""
    return (
        writes.groupBy(*WRITE_KEY)
        .agg(F.min("productname").alias("productname"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= F.lit(2))
    )


def stale_catalogue_prices(catalogue: DataFrame, writes: DataFrame) -> DataFrame:
    """Written names whose catalogue price is not their latest written price.

    Columns ``productname, catalogue_price, latest_price, batch_id, invoice_seq,
    pos``; ``catalogue_price`` is null when the catalogue lacks the name.  A
    clean upsert pipeline leaves this empty.
    """
    latest = latest_prices(writes).withColumnRenamed("price", "latest_price")
    listed = catalogue.select("productname", F.col("price").alias("catalogue_price"))
    return (
        latest.join(listed, "productname", "left")
        .where(~F.col("catalogue_price").eqNullSafe(F.col("latest_price")))
        .select("productname", "catalogue_price", "latest_price", *WRITE_KEY)
    )


def merge_catalogue(catalogue: DataFrame, writes: DataFrame) -> DataFrame:
    """Apply a product write log to a catalogue; each name keeps its last write.

    ``catalogue`` may carry the write key of the write that set each price
    (``batch_id, invoice_seq, pos``); rows without one rank below any write.
    The result carries the key too, so applying the log again, or its batches
    in any order, gives the same catalogue.
    """
    cols = catalogue.columns
    current = catalogue.select(
        "productname",
        *[(F.col(c) if c in cols else F.lit(None).cast(t)).alias(c) for c, t in
          (("batch_id", "bigint"), ("invoice_seq", "bigint"), ("pos", "int"))],
        F.col("price"),
    )
    applied = writes.select("productname", *WRITE_KEY, _applied_price().alias("price"))
    both = current.unionByName(applied)
    best = both.groupBy("productname").agg(
        F.max_by(F.struct(*WRITE_KEY, "price"), F.struct(
            F.col("batch_id").isNotNull().alias("_written"), *[F.col(c) for c in WRITE_KEY]
        )).alias("w")
    )
    return best.select("productname", "w.price", "w.batch_id", "w.invoice_seq", "w.pos")


# Reference SQL (DuckDB, over the input tables).
LATEST_PRICES_SQL = """
SELECT productname, coalesce(price, 0.0) AS price, batch_id, invoice_seq, pos FROM product_write
QUALIFY row_number() OVER (PARTITION BY productname ORDER BY batch_id DESC, invoice_seq DESC, pos DESC) = 1
"""

PRICE_AS_OF_BATCH_SQL = """
SELECT productname, coalesce(price, 0.0) AS price, batch_id FROM product_write WHERE batch_id <= 2000
QUALIFY row_number() OVER (PARTITION BY productname ORDER BY batch_id DESC, invoice_seq DESC, pos DESC) = 1
"""

PRICE_HISTORY_SQL = """
WITH w AS (
  SELECT DISTINCT productname, batch_id, invoice_seq, pos, coalesce(price, 0.0) AS price FROM product_write
), o AS (
  SELECT *, lag(price) OVER (PARTITION BY productname ORDER BY batch_id, invoice_seq, pos) AS previous_price FROM w
)
SELECT productname, batch_id, invoice_seq, pos, price, previous_price FROM o
WHERE previous_price IS NULL OR price <> previous_price
"""

PRICE_STATS_BY_PRODUCT_SQL = """
WITH w AS (SELECT DISTINCT productname, batch_id, invoice_seq, pos, price FROM product_write)
SELECT productname, count(*) AS writes, count(price) AS priced_writes,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price
FROM w GROUP BY productname
"""

INVALID_PRICE_WRITES_SQL = """
SELECT DISTINCT batch_id, invoice_seq, pos, productname, price FROM product_write
WHERE price IS NULL OR price <= 0
"""

REPLAYED_PRODUCT_WRITES_SQL = """
SELECT batch_id, invoice_seq, pos, min(productname) AS productname, count(*) AS copies
FROM product_write GROUP BY batch_id, invoice_seq, pos HAVING count(*) >= 2
"""

STALE_CATALOGUE_PRICES_SQL = """
WITH last AS (
  SELECT productname, coalesce(price, 0.0) AS latest_price, batch_id, invoice_seq, pos FROM product_write
  QUALIFY row_number() OVER (PARTITION BY productname ORDER BY batch_id DESC, invoice_seq DESC, pos DESC) = 1
)
SELECT l.productname, c.price AS catalogue_price, l.latest_price, l.batch_id, l.invoice_seq, l.pos
FROM last l LEFT JOIN catalogue c ON c.productname = l.productname
WHERE c.price IS DISTINCT FROM l.latest_price
"""

UPSERT_CATALOGUE_SQL = """
WITH last AS (
  SELECT productname, coalesce(price, 0.0) AS price FROM product_write
  QUALIFY row_number() OVER (PARTITION BY productname ORDER BY batch_id DESC, invoice_seq DESC, pos DESC) = 1
)
SELECT coalesce(l.productname, c.productname) AS productname,
       CASE WHEN l.productname IS NOT NULL THEN l.price ELSE c.price END AS price
FROM last l FULL OUTER JOIN catalogue c ON c.productname = l.productname
"""


def historical_revenue(items: DataFrame, writes: DataFrame) -> DataFrame:
    """Line items valued at the price their product had at the end of their batch, per product and month.

    Lines and writes are first reduced to one row per product and batch, so a
    popular product costs no more than one row per batch in the price look-up.
    Lines without an earlier or same-batch write are counted as unpriced.
    """
    sold = items.where(F.col("productname").isNotNull()).groupBy("productname", "batch_id").agg(
        F.coalesce(F.sum(F.col("quantity").cast("long")), F.lit(0)).alias("quantity"), F.count(F.lit(1)).alias("n")
    )
    written = writes.groupBy("productname", "batch_id").agg(
        F.max_by(F.coalesce("price", F.lit(0.0)), F.struct("invoice_seq", "pos")).alias("written")
    )
    so_far = Window.partitionBy("productname").orderBy("batch_id")
    valued = sold.join(written, ["productname", "batch_id"], "full").withColumn(
        "price", F.last("written", ignorenulls=True).over(so_far)
    ).where(F.col("n").isNotNull())
    return valued.groupBy(F.trunc(batch_day(F.col("batch_id")), "month").alias("month"), "productname").agg(
        F.coalesce(F.sum(F.col("price") * F.col("quantity")), F.lit(0.0)).alias("amount"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("n").alias("lines"),
        F.sum(F.when(F.col("price").isNull(), F.col("n")).otherwise(F.lit(0))).alias("unpriced_lines"),
    )


# Reference SQL (DuckDB): each line takes the last price written up to its batch.
HISTORICAL_REVENUE_SQL = """
WITH written AS (
  SELECT productname, batch_id, coalesce(price, 0.0) AS price FROM product_write
  QUALIFY row_number() OVER (PARTITION BY productname, batch_id ORDER BY invoice_seq DESC, pos DESC) = 1
)
SELECT CAST(date_trunc('month', TIMESTAMP '2026-01-01' + to_hours(i.batch_id)) AS DATE) AS month, i.productname,
       coalesce(sum(w.price * coalesce(i.quantity, 0)), 0.0) AS amount,
       CAST(sum(coalesce(i.quantity, 0)) AS BIGINT) AS total_quantity,
       count(*) AS lines, count(*) - count(w.price) AS unpriced_lines
FROM (SELECT * FROM invoice_item WHERE productname IS NOT NULL) i
ASOF LEFT JOIN written w ON i.productname = w.productname AND i.batch_id >= w.batch_id
GROUP BY ALL
"""
