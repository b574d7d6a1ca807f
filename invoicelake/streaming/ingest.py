"""Continuous ingest: invoice files or typed invoices, micro-batch by micro-batch.

Each micro-batch is recorded exactly as a batch run records a batch, under
batch id ``base + epoch`` and a writer name of the stream's own.  Both are
chosen when the stream first starts (``base`` above every id already stored)
and are saved beside the checkpoint, so they stay fixed for its life.  A
micro-batch that is re-run after a failure carries the same epoch, so it
replaces its own rows and is never counted twice; other writers' rows are
never touched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from invoicelake.functions.json_codec import parse_invoices
from invoicelake.plans.ingest import TEXT_WRITER, TYPED_WRITER, ingest_raw, record, record_typed
from invoicelake.sources.landing import number_lines, stream_lines
from invoicelake.sources.stores import InvoiceStores


MICROS_PER_DAY = 86_400_000_000


def stream_identity(spark: SparkSession, stores: InvoiceStores, checkpoint: str, feed: str) -> tuple[int, str]:
    """The stream's first batch id and writer name: saved on first start, read back on every restart."""
    marker, schema = f"{checkpoint.rstrip('/')}_identity", "base BIGINT, writer STRING"
    # An absent folder reads as an empty one.
    spark.createDataFrame([], schema).write.mode("ignore").json(marker)
    saved = spark.read.schema(schema).json(marker).first()
    if saved:
        return saved.base, saved.writer
    latest = stores.max_batch_id()
    identity = (0 if latest is None else latest + 1, f"{feed}-{uuid.uuid4().hex}")
    spark.createDataFrame([identity], schema).coalesce(1).write.mode("append").json(marker)
    return identity


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_invoice_file_stream(
    spark: SparkSession,
    landing: str,
    stores: InvoiceStores,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Ingest JSON Lines files as they land; files are taken in modification-time order."""
    stores.create()
    base, writer = stream_identity(spark, stores, checkpoint, TEXT_WRITER)
    lines = stream_lines(spark, landing, max_files_per_trigger).select(
        "value", "_metadata.file_path", "_metadata.file_block_start"
    )

    def run_batch(batch: DataFrame, epoch: int) -> None:
        restored = batch.select(
            "value",
            F.struct(F.col("file_path"), F.col("file_block_start")).alias("_metadata"),
        )
        numbered = number_lines(restored, landing)
        raw = numbered.select(
            F.col("arrival_seq").alias("invoice_seq"), F.lit(base + epoch).cast("long").alias("batch_id"), "body"
        )
        ingest_raw(stores, raw, writer=writer)

    sink = lines.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
    return _trigger(sink, available_now, interval).start()


def mark_repeats(bodies: DataFrame, seen: DataFrame) -> DataFrame:
    """``bodies`` with ``repeated``: whether an earlier one has the same text and was received at most a day apart.

    Both frames hold ``batch_id, invoice_seq`` (the order of arrival), ``digest``
    of the text and ``received_at``.  Each invoice is compared within its day of
    receipt and the days next to it, so a text sent all the time is spread over many tasks.
    """
    columns = ["digest", "received_at", "batch_id", "invoice_seq"]
    second = F.unix_micros("received_at")
    day = F.floor(second / MICROS_PER_DAY).cast("long")
    known = bodies.select(*columns, F.lit(True).alias("asked")).unionByName(seen.select(*columns, F.lit(False).alias("asked")))
    near = Window.partitionBy("digest", "near_day").orderBy("at").rangeBetween(-MICROS_PER_DAY, MICROS_PER_DAY)
    arrival = F.struct("batch_id", "invoice_seq")
    earlier = (
        known.select("*", second.alias("at"), day.alias("day"), F.explode(F.sequence(day - 1, day + 1)).alias("near_day"))
        .withColumn("first", F.min(arrival).over(near))
        .where(F.col("asked") & (F.col("day") == F.col("near_day")) & (F.col("first") < arrival))
    )
    repeated = earlier.select("batch_id", "invoice_seq", F.lit(True).alias("repeated"))
    return bodies.join(repeated, ["batch_id", "invoice_seq"], "left").withColumn("repeated", F.coalesce("repeated", F.lit(False)))


def start_once_stream(
    spark: SparkSession,
    bodies: DataFrame,
    stores: InvoiceStores,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Ingest a stream of invoice text, leaving out what its sender repeats within a day.

    ``bodies`` holds ``invoice_seq, batch_id, received_at, body`` and comes in the
    order of ``(batch_id, invoice_seq)``.  A digest of each text is kept beside the
    checkpoint in a folder per day of receipt.  A micro-batch reads only the days
    next to its own, and writes its digests before its invoices.  When it is run
    again it replaces its invoices, and digests that are there twice change nothing.
    """
    stores.create()
    base, writer = stream_identity(spark, stores, checkpoint, TEXT_WRITER)
    seen_path = f"{checkpoint.rstrip('/')}_seen"
    schema = "digest BINARY, received_at TIMESTAMP, batch_id BIGINT, invoice_seq BIGINT, epoch BIGINT, day BIGINT"
    day = F.floor(F.unix_micros("received_at") / MICROS_PER_DAY).cast("long")

    def run_batch(batch: DataFrame, epoch: int) -> None:
        batch = batch.withColumn("digest", F.unhex(F.sha2("body", 256))).withColumn("day", day).persist()
        try:
            first, last = batch.agg(F.min("day"), F.max("day")).first()
            if first is None:
                return
            batch.select("digest", "received_at", "batch_id", "invoice_seq", "day").write.mode("append").partitionBy("day").parquet(
                f"{seen_path}/epoch={epoch}"
            )
            seen = spark.read.schema(schema).parquet(seen_path).where((F.col("epoch") < epoch) & F.col("day").between(first - 1, last + 1))
            fresh = mark_repeats(batch, seen).where(~F.col("repeated")).select("invoice_seq", "batch_id", "body")
            parsed = parse_invoices(fresh).withColumn("order_batch", F.col("batch_id"))
            record(stores, parsed.withColumn("batch_id", F.lit(base + epoch).cast("long")), writer)
        finally:
            batch.unpersist()

    sink = bodies.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
    return _trigger(sink, available_now, interval).start()


def start_typed_stream(
    spark: SparkSession,
    invoices: DataFrame,
    stores: InvoiceStores,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Record a stream of typed invoices; write order follows each row's own batch id."""
    stores.create()
    base, writer = stream_identity(spark, stores, checkpoint, TYPED_WRITER)

    def run_batch(batch: DataFrame, epoch: int) -> None:
        record_typed(stores, batch, batch_id=base + epoch, writer=writer)

    sink = invoices.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
    return _trigger(sink, available_now, interval).start()


def start_reject_stream(
    bodies: DataFrame, quarantine: str, checkpoint: str, available_now: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    """Quarantine faulty invoice bodies: ``invoice_seq, error, body`` per ``batch_id`` folder.

    The Parquet file sink commits each micro-batch in its own log, so a
    restart neither loses nor repeats a reject.
    """
    rejects = (
        parse_invoices(bodies.select("invoice_seq", "batch_id", "body"))
        .where(F.col("error").isNotNull())
        .select("invoice_seq", "batch_id", "error", "body")
    )
    writer = (
        rejects.writeStream.format("parquet")
        .partitionBy("batch_id")
        .option("checkpointLocation", checkpoint)
        .option("path", quarantine)
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start()


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """Rejects committed by ``start_reject_stream``."""
    return spark.read.schema("invoice_seq BIGINT, error STRING, body STRING, batch_id BIGINT").parquet(quarantine)

