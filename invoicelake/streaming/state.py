"""Running per-product state kept current as rows stream in.

The aggregations are Spark streaming aggregations: their state lives in the
checkpointed state store.  Each micro-batch appends its changed rows to a
Parquet table with its epoch, and a reader takes each key's row from the newest
epoch.  An epoch re-run after a failure starts from the same state and input,
so it only adds equal rows.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from invoicelake.operators.lines import accepted_invoices
from invoicelake.operators.ranking import top_product

EPOCH = "epoch"


def _upsert_epoch(batch: DataFrame, epoch: int, path: str) -> None:
    batch.withColumn(EPOCH, F.lit(epoch).cast("long")).write.mode("append").parquet(path)


def read_current(spark: SparkSession, path: str, schema: str, *keys: str) -> DataFrame:
    """The newest row for each value of ``keys`` in a versioned table."""
    table = spark.read.schema(f"{schema}, {EPOCH} BIGINT").parquet(path)
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    rest = [c for c in cols if c not in keys]
    newest = table.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col(EPOCH)).alias("_r"))
    return newest.select(*[F.col(c if c in keys else f"_r.{c}").alias(c) for c in cols])


@contextmanager
def state_partitions_of(spark: SparkSession, partitions: int | None):
    """Within the block, a newly started stateful query keeps its state in ``partitions`` partitions.

    The number is fixed in the checkpoint when a query first starts, so it is
    chosen here rather than inherited from whatever the session holds.
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    if partitions:
        spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def _start(stream, upsert, checkpoint: str, mode: str, available_now: bool, interval: str,
           state_partitions: int | None = None) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    with state_partitions_of(stream.sparkSession, state_partitions):
        return writer.start()


TOTALS_SCHEMA = "productname STRING, total_quantity BIGINT, lines BIGINT"


def start_product_totals(items: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                         interval: str = "1 minute", state_partitions: int | None = None) -> StreamingQuery:
    """Keep ``productname, total_quantity, lines`` current in the versioned table ``table``."""
    totals = (
        items.where(F.col("productname").isNotNull())
        .groupBy("productname")
        .agg(
            F.sum(F.coalesce(F.col("quantity").cast("long"), F.lit(0).cast("long"))).alias("total_quantity"),
            F.count(F.lit(1)).alias("lines"),
        )
    )
    return _start(totals, lambda b, e: _upsert_epoch(b, e, table), checkpoint, "update", available_now, interval,
                  state_partitions)


def read_product_totals(spark: SparkSession, table: str) -> DataFrame:
    return read_current(spark, table, TOTALS_SCHEMA, "productname")


PRICES_SCHEMA = "productname STRING, price DOUBLE, batch_id BIGINT, invoice_seq BIGINT, pos INT"


def start_latest_prices(writes: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                        interval: str = "1 minute", state_partitions: int | None = None) -> StreamingQuery:
    """Keep each name's latest price current, whatever order the writes arrive in."""
    latest = writes.groupBy("productname").agg(
        F.max(
            F.struct("batch_id", "invoice_seq", "pos", F.coalesce(F.col("price"), F.lit(0.0)).alias("price"))
        ).alias("w")
    )
    flat = latest.select("productname", "w.price", "w.batch_id", "w.invoice_seq", "w.pos")
    return _start(flat, lambda b, e: _upsert_epoch(b, e, table), checkpoint, "update", available_now, interval,
                  state_partitions)


def read_latest_prices(spark: SparkSession, table: str) -> DataFrame:
    return read_current(spark, table, PRICES_SCHEMA, "productname")


WINNER_SCHEMA = "slot INT, productname STRING, price DOUBLE, total_quantity BIGINT"


def start_most_bought(items: DataFrame, catalogue: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                      interval: str = "1 minute", state_partitions: int | None = None) -> StreamingQuery:
    """Keep the most-bought product and its catalogue price current.

    The totals are a complete-mode aggregation (state: one row per product);
    each micro-batch takes the top row and looks it up in the catalogue.  An
    epoch always writes one row, empty when there is no winner.
    """
    totals = (
        items.where(F.col("productname").isNotNull())
        .groupBy("productname")
        .agg(F.sum(F.coalesce(F.col("quantity").cast("long"), F.lit(0).cast("long"))).alias("total_quantity"))
    )

    def upsert(batch: DataFrame, epoch: int) -> None:
        winner = top_product(batch)
        priced = catalogue.select("productname", "price").join(F.broadcast(winner), "productname")
        slot = batch.sparkSession.range(1).select(F.lit(0).alias("slot"))
        row = slot.join(priced.withColumn("slot", F.lit(0)), "slot", "left").select(
            "slot", "productname", "price", "total_quantity"
        )
        _upsert_epoch(row, epoch, table)

    return _start(totals, upsert, checkpoint, "complete", available_now, interval, state_partitions)


def read_most_bought(spark: SparkSession, table: str) -> DataFrame:
    current = read_current(spark, table, WINNER_SCHEMA, "slot")
    return current.where(F.col("productname").isNotNull()).select("productname", "price", "total_quantity")


# Invoices arrive up to 48 hours late.
LATENESS = "50 hours"
HOURLY_SCHEMA = "hour_start TIMESTAMP, hour_end TIMESTAMP, productname STRING, total_quantity BIGINT, lines BIGINT"


def start_hourly_quantity(
    invoices: DataFrame, table: str, checkpoint: str, watermark: str = LATENESS, available_now: bool = True,
    interval: str = "1 minute", state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep the hourly quantity per product, by receipt time, current in the versioned table ``table``.

    An hour is there from its first invoice on, and late ones are added to it.
    Its state is held until ``watermark`` behind the newest receipt time seen;
    invoices of hours before that are dropped.
    """
    accepted = accepted_invoices(invoices.select("invoice_seq", "batch_id", "received_at", "items"))
    lines = accepted.select(
        "received_at", F.explode("items").alias("item")
    ).select("received_at", F.col("item.productJSON.name").alias("productname"), F.col("item.quantity").alias("quantity"))
    hourly = (
        lines.withWatermark("received_at", watermark)
        .groupBy(F.window("received_at", "1 hour").alias("w"), "productname")
        .agg(F.sum(F.col("quantity").cast("long")).alias("total_quantity"), F.count(F.lit(1)).alias("lines"))
        .select(F.col("w.start").alias("hour_start"), F.col("w.end").alias("hour_end"), "productname", "total_quantity", "lines")
    )
    return _start(hourly, lambda b, e: _upsert_epoch(b, e, table), checkpoint, "update", available_now, interval,
                  state_partitions)


def read_hourly_quantity(spark: SparkSession, table: str) -> DataFrame:
    return read_current(spark, table, HOURLY_SCHEMA, "hour_start", "productname")
