"""Recording invoices into the stores.

Every pipeline ends in ``record``: rejected invoices go to the quarantine,
accepted lines upsert the product log (one row per name per batch, the last
line in write order winning) and append line items.  One commit at the end
makes all three visible together; a run stopped before it is repaired by
running the same batches again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelake.functions import errors
from invoicelake.functions.calendar import batch_from_landing_path
from invoicelake.functions.ids import line_id
from invoicelake.functions.json_codec import PARSED_BODIES_CTE, parse_invoices
from invoicelake.functions.validation import fill_item_defaults
from invoicelake.operators.lines import TYPED_LINES_CTE, with_typed_error
from invoicelake.sources.landing import placed_lines, read_invoice_files, read_lines
from invoicelake.sources.stores import ITEMS, PRODUCTS, REJECTS, InvoiceStores, new_attempt

ALL_STEPS = ("quarantine", "products", "items")

# The writers of batch runs.  Where batch ids are equal, typed invoices come after text.
TEXT_WRITER = "text"
TYPED_WRITER = "typed"


def latest_per_batch(lines: DataFrame) -> DataFrame:
    """One product-log row per (batch, name): the price of the last line in write order."""
    last = lines.groupBy("batch_id", "productname").agg(
        F.max(F.struct("order_batch", "invoice_seq", "pos", "price")).alias("w")
    )
    return last.select("productname", "w.price", "w.order_batch", "w.invoice_seq", "w.pos", "batch_id")


def record(stores: InvoiceStores, checked: DataFrame, writer: str, steps: tuple[str, ...] = ALL_STEPS) -> None:
    """Write checked invoices to the stores as ``writer``, replacing its earlier rows of the same batches.

    ``checked`` holds ``batch_id`` (the batch written), ``order_batch`` (the
    batch that orders the writes), ``invoice_seq``, ``error`` and defaulted
    ``items`` (null when rejected), and optionally ``body``.  ``steps`` lets an
    operator run part of the sequence, e.g. to re-run only the line items.
    """
    checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
    attempt, written = new_attempt(), []
    try:
        if "quarantine" in steps:
            body = F.col("body") if "body" in checked.columns else F.lit(None).cast("string")
            rejects = checked.where(F.col("error").isNotNull()).withColumn("body", body)
            stores.write(REJECTS, rejects, writer, attempt)
            written.append(REJECTS)
        lines = _lines(checked.where(F.col("error").isNull()))
        if "products" in steps:
            stores.write(PRODUCTS, latest_per_batch(lines), writer, attempt)
            written.append(PRODUCTS)
        if "items" in steps:
            # Ids come from the write key, so a batch written again keeps its ids.
            named = None if writer == TYPED_WRITER else writer
            ids = line_id(F.col("order_batch"), F.col("invoice_seq"), F.col("pos"), named)
            stores.write(ITEMS, lines.withColumn("id", ids), writer, attempt)
            written.append(ITEMS)
        # Every batch in the input is committed, even one left without rows.
        stores.commit(written, checked.select("batch_id").distinct(), writer, attempt)
    finally:
        checked.unpersist()


def _lines(accepted: DataFrame) -> DataFrame:
    return accepted.select(
        "invoice_seq", "batch_id", "order_batch", F.posexplode("items").alias("pos", "item")
    ).select(
        "invoice_seq",
        "batch_id",
        "order_batch",
        F.col("pos").cast("int").alias("pos"),
        F.col("item.productJSON.name").alias("productname"),
        F.col("item.productJSON.price").alias("price"),
        F.col("item.quantity").alias("quantity"),
    )


def ingest_raw(
    stores: InvoiceStores, raw: DataFrame, steps: tuple[str, ...] = ALL_STEPS, writer: str = TEXT_WRITER
) -> None:
    """Ingest JSON invoice text: ``invoice_seq, batch_id, body`` in arrival order per batch."""
    parsed = parse_invoices(raw.select("invoice_seq", "batch_id", "body"))
    stray = F.col("batch_id") == F.lit(errors.NO_BATCH_ID)
    parsed = parsed.withColumn("error", F.when(stray, F.lit(errors.NO_BATCH)).otherwise(F.col("error")))
    # Only rejects are stored with their text.
    parsed = parsed.withColumn("body", F.when(F.col("error").isNotNull(), F.col("body")))
    record(stores, parsed.withColumn("order_batch", F.col("batch_id")), writer, steps)


def ingest_files(
    spark: SparkSession,
    landing: str,
    stores: InvoiceStores,
    batch_id: int | None = None,
    steps: tuple[str, ...] = ALL_STEPS,
) -> DataFrame:
    """Ingest every file under ``landing``; returns the stored per-product state.

    Each line's batch comes from its ``dt=/hour=`` folders unless ``batch_id``
    is given.  Lines of files outside such folders are set aside as ``no_batch``
    under batch -1.  A line's ``invoice_seq`` is its arrival rank within its batch.
    """
    stores.create()
    # The files are opened once; numbering their lines reads them twice.
    lines = placed_lines(read_lines(spark, landing)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Invoices are numbered from 0 within each batch, so a batch ingested again
        # on its own gets the same numbers (and line ids) as in a larger run.
        if batch_id is None:
            raw = read_invoice_files(spark, landing, group_of=batch_from_landing_path, lines=lines)
            batch = F.coalesce("group", F.lit(errors.NO_BATCH_ID).cast("long"))
            raw = raw.select(F.col("group_seq").alias("invoice_seq"), batch.alias("batch_id"), "body")
        else:
            raw = read_invoice_files(spark, landing, lines=lines).select(
                F.col("arrival_seq").alias("invoice_seq"), F.lit(batch_id).cast("long").alias("batch_id"), "body"
            )
        ingest_raw(stores, raw, steps)
    finally:
        lines.unpersist()
    return stores.state()


def record_typed(
    stores: InvoiceStores,
    invoices: DataFrame,
    batch_id=None,
    steps: tuple[str, ...] = ALL_STEPS,
    writer: str = TYPED_WRITER,
) -> None:
    """Record typed invoices (``invoice_seq, batch_id, items``).

    Writes go to each row's own ``batch_id`` unless ``batch_id`` (an int or a
    column) names the batch to write; write order always follows the rows'
    own ``(batch_id, invoice_seq, pos)``.
    """
    checked = with_typed_error(invoices.select("invoice_seq", "batch_id", "items"))
    checked = checked.withColumn(
        "items", F.when(F.col("error").isNull(), fill_item_defaults(F.col("items")))
    ).withColumn("order_batch", F.col("batch_id"))
    if batch_id is not None:
        target = batch_id if not isinstance(batch_id, int) else F.lit(batch_id)
        checked = checked.withColumn("batch_id", target.cast("long"))
    record(stores, checked, writer, steps)


# Reference SQL (DuckDB, over invoice_body): the stored state after ingesting
# every body, and the most-bought product read from it.
INGESTED_STATE_SQL = PARSED_BODIES_CTE + """
, last AS (
  SELECT productname, price FROM accepted_lines
  QUALIFY row_number() OVER (PARTITION BY productname ORDER BY batch_id DESC, invoice_seq DESC, pos DESC) = 1
), tot AS (
  SELECT productname, CAST(sum(quantity) AS BIGINT) AS total_quantity, count(*) AS lines
  FROM accepted_lines GROUP BY productname
)
SELECT productname, price, total_quantity, lines FROM last JOIN tot USING (productname)
"""

INGESTED_MOST_BOUGHT_SQL = PARSED_BODIES_CTE + """
, last AS (
  SELECT productname, price FROM accepted_lines
  QUALIFY row_number() OVER (PARTITION BY productname ORDER BY batch_id DESC, invoice_seq DESC, pos DESC) = 1
), tot AS (
  SELECT productname, CAST(sum(quantity) AS BIGINT) AS total_quantity FROM accepted_lines GROUP BY productname
)
SELECT productname, price, total_quantity FROM last JOIN tot USING (productname)
ORDER BY total_quantity DESC, productname LIMIT 1
"""

# The state after text and typed invoices were recorded into the same stores.
BOTH_FEEDS_STATE_SQL = f"""
WITH both_lines AS (
  SELECT * FROM ({PARSED_BODIES_CTE} SELECT batch_id, 0 AS feed, invoice_seq, pos, productname, price, quantity FROM accepted_lines)
  UNION ALL
  SELECT * FROM ({TYPED_LINES_CTE} SELECT batch_id, 1 AS feed, invoice_seq, pos, productname, price, quantity FROM lines)
), last AS (
  SELECT productname, price FROM both_lines
  QUALIFY row_number() OVER (PARTITION BY productname ORDER BY batch_id DESC, feed DESC, invoice_seq DESC, pos DESC) = 1
), tot AS (
  SELECT productname, CAST(sum(quantity) AS BIGINT) AS total_quantity, count(*) AS lines FROM both_lines GROUP BY productname
)
SELECT productname, price, total_quantity, lines FROM last JOIN tot USING (productname)
"""

# The most-bought product after the batches below 2200, and after all.
RESUMED_MOST_BOUGHT_SQL = PARSED_BODIES_CTE + """
, runs AS (
  SELECT 1 AS run, * FROM accepted_lines WHERE batch_id < 2200 UNION ALL SELECT 2 AS run, * FROM accepted_lines
), last AS (
  SELECT run, productname, price FROM runs QUALIFY row_number() OVER (
    PARTITION BY run, productname ORDER BY batch_id DESC, invoice_seq DESC, pos DESC) = 1
), tot AS (
  SELECT run, productname, CAST(sum(quantity) AS BIGINT) AS total_quantity FROM runs GROUP BY run, productname
)
SELECT run, productname, total_quantity, price FROM last JOIN tot USING (run, productname)
QUALIFY row_number() OVER (PARTITION BY run ORDER BY total_quantity DESC, productname) = 1
"""

# The stored state when an invoice repeated within a day is recorded once.
INGESTED_ONCE_STATE_SQL = PARSED_BODIES_CTE + """
, fresh AS (
  SELECT a.invoice_seq FROM invoice_body a WHERE NOT EXISTS (
    SELECT 1 FROM invoice_body b WHERE b.body = a.body AND (b.batch_id, b.invoice_seq) < (a.batch_id, a.invoice_seq)
      AND abs(epoch_us(b.received_at) - epoch_us(a.received_at)) <= 86400000000)
), once AS (
  SELECT * FROM accepted_lines WHERE invoice_seq IN (SELECT invoice_seq FROM fresh)
)
SELECT productname, arg_max(price, (batch_id, invoice_seq, pos)) AS price,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, count(*) AS lines
FROM once GROUP BY productname
"""
