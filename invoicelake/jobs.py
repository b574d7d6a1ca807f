"""Runnable jobs: each takes a session and the folder holding the input tables.

A folder holds ``invoice_body``, ``invoice_doc``, ``invoice_item``,
``product_write``, ``catalogue`` and ``shop_order`` as ``<name>.parquet``.  Every job returns a
lazy DataFrame; nothing is collected.  Jobs that write stores or checkpoints
write them under a fresh folder of the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelake.functions.json_codec import invoice_json, parse_invoices, product_json
from invoicelake.operators import aggregates, baskets as basket_ops, catalogue as cat_ops
from invoicelake.operators import graph, lines as line_ops, models, periods, prices, quality, ranking, sketches
from invoicelake.plans import most_bought as mb
from invoicelake.plans.ingest import ingest_raw, record_typed
from invoicelake.session import new_namespace_name, new_run_dir, task_count, work_root
from invoicelake.sources import tables
from invoicelake.sources.stores import InvoiceStores
from invoicelake.streaming import ingest as stream_ingest
from invoicelake.streaming import state as stream_state

# The batch that price_as_of_batch reports on by default.
PRICE_AS_OF_BATCH = 2000


def _items(spark, d):
    return tables.invoice_item(spark, d)


def _totals(spark, d):
    return aggregates.quantity_by_product(_items(spark, d))


def _accepted(spark, d):
    return line_ops.accepted_invoices(tables.invoice_doc(spark, d))


def _baskets(spark, d):
    return basket_ops.baskets(_accepted(spark, d))


def _parsed(spark, d):
    return parse_invoices(tables.invoice_body(spark, d).select("invoice_seq", "batch_id", "body"))


def new_stores(spark: SparkSession, label: str) -> InvoiceStores:
    """Empty stores in a new namespace under the session's work folder."""
    return InvoiceStores(spark, new_namespace_name(label), new_run_dir(spark, label)).create()


# -- line-item totals -----------------------------------------------------------

def quantity_by_product(spark: SparkSession, d: str) -> DataFrame:
    return _totals(spark, d)


def quantity_by_product_and_batch(spark: SparkSession, d: str) -> DataFrame:
    return aggregates.quantity_by_product_and_batch(_items(spark, d))


def daily_product_quantity(spark: SparkSession, d: str) -> DataFrame:
    return aggregates.daily_product_quantity(_items(spark, d))


def running_quantity_by_batch(spark: SparkSession, d: str) -> DataFrame:
    return aggregates.running_quantity_by_batch(_items(spark, d))


def product_first_last_seen(spark: SparkSession, d: str) -> DataFrame:
    return aggregates.product_first_last_seen(_items(spark, d))


def product_share(spark: SparkSession, d: str) -> DataFrame:
    return aggregates.product_share(_items(spark, d))


def rank_products(spark: SparkSession, d: str) -> DataFrame:
    return ranking.rank_products(_totals(spark, d))


def top_product(spark: SparkSession, d: str) -> DataFrame:
    return ranking.top_product(_totals(spark, d))


def top_k_products(spark: SparkSession, d: str) -> DataFrame:
    return ranking.top_k_products(_totals(spark, d), tables.catalogue(spark, d), 10)


def most_bought_per_batch(spark: SparkSession, d: str) -> DataFrame:
    return ranking.most_bought_per_batch(_items(spark, d))


def most_bought_product(spark: SparkSession, d: str) -> DataFrame:
    return mb.most_bought_product(_items(spark, d), tables.catalogue(spark, d))


def most_bought_to_json(spark: SparkSession, d: str) -> DataFrame:
    return mb.most_bought_to_json(most_bought_product(spark, d))


def attach_catalogue_price(spark: SparkSession, d: str) -> DataFrame:
    return cat_ops.attach_catalogue_price(_totals(spark, d), tables.catalogue(spark, d))


def orphan_item_names(spark: SparkSession, d: str) -> DataFrame:
    return cat_ops.orphan_item_names(_items(spark, d), tables.catalogue(spark, d))


def never_bought_products(spark: SparkSession, d: str) -> DataFrame:
    return cat_ops.never_bought_products(_items(spark, d), tables.catalogue(spark, d))


def merge_name_variants(spark: SparkSession, d: str) -> DataFrame:
    return cat_ops.merge_name_variants(_totals(spark, d), tables.catalogue(spark, d))


def name_variant_groups(spark: SparkSession, d: str) -> DataFrame:
    return cat_ops.name_variant_groups(_items(spark, d), tables.catalogue(spark, d))


def nonpositive_quantity_lines(spark: SparkSession, d: str) -> DataFrame:
    return quality.nonpositive_quantity_lines(_items(spark, d))


def approx_distinct_products(spark: SparkSession, d: str) -> DataFrame:
    return sketches.approx_distinct_products(_items(spark, d))


def approx_distinct_products_per_day(spark: SparkSession, d: str) -> DataFrame:
    return sketches.approx_distinct_products_per_day(_items(spark, d))


def approx_quantity_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return sketches.approx_quantity_quantiles(_items(spark, d))


def approx_heavy_hitters(spark: SparkSession, d: str) -> DataFrame:
    return sketches.approx_heavy_hitters(_items(spark, d))


# -- catalogue and product writes -----------------------------------------------

def scan_invoice_items(spark: SparkSession, d: str) -> DataFrame:
    return _items(spark, d).select("id", "productname", "quantity", "batch_id")


def scan_catalogue(spark: SparkSession, d: str) -> DataFrame:
    return tables.catalogue(spark, d).select("productname", "price")


def lookup_product(spark: SparkSession, d: str, name: str | None = None) -> DataFrame:
    """Look up ``name``; by default the smallest catalogue name, as a self-check."""
    catalogue = tables.catalogue(spark, d)
    if name is None:
        name = catalogue.agg(F.min("productname")).first()[0]
    return cat_ops.lookup_product(catalogue, name)


def nest_products(spark: SparkSession, d: str) -> DataFrame:
    return tables.catalogue(spark, d).select(
        "productname", product_json(F.col("productname"), F.col("price")).alias("body")
    )


def latest_prices(spark: SparkSession, d: str) -> DataFrame:
    return prices.latest_prices(tables.product_write(spark, d))


def price_as_of_batch(spark: SparkSession, d: str, batch: int = PRICE_AS_OF_BATCH) -> DataFrame:
    return prices.price_as_of_batch(tables.product_write(spark, d), batch)


def price_history(spark: SparkSession, d: str) -> DataFrame:
    return prices.price_history(tables.product_write(spark, d))


def price_stats_by_product(spark: SparkSession, d: str) -> DataFrame:
    return prices.price_stats_by_product(tables.product_write(spark, d))


def invalid_price_writes(spark: SparkSession, d: str) -> DataFrame:
    return prices.invalid_price_writes(tables.product_write(spark, d))


def replayed_product_writes(spark: SparkSession, d: str) -> DataFrame:
    return prices.replayed_product_writes(tables.product_write(spark, d))


def stale_catalogue_prices(spark: SparkSession, d: str) -> DataFrame:
    return prices.stale_catalogue_prices(tables.catalogue(spark, d), tables.product_write(spark, d))


def upsert_catalogue(spark: SparkSession, d: str) -> DataFrame:
    """Merge the write log into the catalogue and store it as a table; then apply the
    log's first batch again onto the stored table, which must change nothing."""
    writes = tables.product_write(spark, d)
    database = new_namespace_name("catalogue")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{new_run_dir(spark, 'catalogue')}'")
    merged = prices.merge_catalogue(tables.catalogue(spark, d), writes)
    merged.write.format("parquet").saveAsTable(f"{database}.catalogue_v0")
    first = writes.agg(F.min("batch_id")).scalar()
    again = prices.merge_catalogue(spark.table(f"{database}.catalogue_v0"), writes.where(F.col("batch_id") == first))
    again.write.format("parquet").saveAsTable(f"{database}.catalogue_v1")
    return spark.table(f"{database}.catalogue_v1").select("productname", "price")


# -- invoice bodies -------------------------------------------------------------

def parse_invoice_bodies(spark: SparkSession, d: str) -> DataFrame:
    return _parsed(spark, d).select("invoice_seq", "batch_id", "error", "items")


def validate_invoice_bodies(spark: SparkSession, d: str) -> DataFrame:
    """Write the rejects to a quarantine and read them back."""
    stores = new_stores(spark, "validate")
    ingest_raw(stores, tables.invoice_body(spark, d), steps=("quarantine",))
    return stores.rejects().select("invoice_seq", "batch_id", "error", "body")


def invoices_to_json(spark: SparkSession, d: str) -> DataFrame:
    return _parsed(spark, d).where(F.col("error").isNull()).select(
        "invoice_seq", invoice_json(F.col("items")).alias("body")
    )


def repeated_invoice_bodies(spark: SparkSession, d: str) -> DataFrame:
    return quality.repeated_invoice_bodies(tables.invoice_body(spark, d))


def late_arrivals(spark: SparkSession, d: str) -> DataFrame:
    return quality.late_arrivals(tables.invoice_body(spark, d))


def reject_counts(spark: SparkSession, d: str) -> DataFrame:
    return quality.reject_counts(_parsed(spark, d))


def batch_summary(spark: SparkSession, d: str) -> DataFrame:
    return quality.batch_summary(_parsed(spark, d))


# -- typed invoices -------------------------------------------------------------

def validate_typed_invoices(spark: SparkSession, d: str) -> DataFrame:
    return line_ops.validate_typed_invoices(tables.invoice_doc(spark, d))


def explode_invoice_lines(spark: SparkSession, d: str) -> DataFrame:
    return line_ops.explode_invoice_lines(tables.invoice_doc(spark, d))


def _lines(spark, d):
    return line_ops.invoice_lines(_accepted(spark, d))


def extract_products(spark: SparkSession, d: str) -> DataFrame:
    return line_ops.extract_products(_lines(spark, d))


def extract_line_quantities(spark: SparkSession, d: str) -> DataFrame:
    return line_ops.extract_line_quantities(_lines(spark, d))


def assign_item_ids(spark: SparkSession, d: str) -> DataFrame:
    return line_ops.assign_item_ids(_lines(spark, d)).select("invoice_seq", "pos", "batch_id", "id")


def invoice_totals(spark: SparkSession, d: str) -> DataFrame:
    return basket_ops.invoice_totals(_accepted(spark, d))


def revenue_by_product(spark: SparkSession, d: str) -> DataFrame:
    return basket_ops.revenue_by_product(_lines(spark, d))


def repeated_typed_invoices(spark: SparkSession, d: str) -> DataFrame:
    return basket_ops.repeated_typed_invoices(tables.invoice_doc(spark, d))


def daily_revenue(spark: SparkSession, d: str) -> DataFrame:
    return basket_ops.daily_revenue(_accepted(spark, d))


def basket_size_distribution(spark: SparkSession, d: str) -> DataFrame:
    return basket_ops.basket_size_distribution(_accepted(spark, d))


def frequent_itemsets(spark: SparkSession, d: str) -> DataFrame:
    return basket_ops.frequent_itemsets(_baskets(spark, d), 0.01)[0]


def association_rules(spark: SparkSession, d: str) -> DataFrame:
    return basket_ops.association_rules(_baskets(spark, d), 0.01, 0.2)


def top_copurchase_partners(spark: SparkSession, d: str) -> DataFrame:
    return basket_ops.top_copurchase_partners(_baskets(spark, d), 5)


def bought_next(spark: SparkSession, d: str) -> DataFrame:
    """Goods that shops enter right after another more often than chance has it."""
    work_root(spark)
    return basket_ops.bought_next(line_ops.accepted_invoices(tables.read_table(spark, d, "shop_order")))


def misspelt_names(spark: SparkSession, d: str) -> DataFrame:
    """Catalogue names that bought names outside the catalogue probably stand for."""
    return cat_ops.misspelt_names(_items(spark, d), tables.catalogue(spark, d))


def most_bought_by_period(spark: SparkSession, d: str) -> DataFrame:
    """The most-bought product between any two days, with its catalogue price."""
    return periods.most_bought_by_period(_items(spark, d), tables.catalogue(spark, d))


def product_communities(spark: SparkSession, d: str) -> DataFrame:
    return graph.product_communities(_baskets(spark, d), 5)


def basket_clusters(spark: SparkSession, d: str) -> DataFrame:
    return models.basket_clusters(_baskets(spark, d))


def product_recommendations(spark: SparkSession, d: str) -> DataFrame:
    return models.product_recommendations(_baskets(spark, d))


def demand_forecast(spark: SparkSession, d: str) -> DataFrame:
    return models.demand_forecast(_items(spark, d))


def price_anomaly_model(spark: SparkSession, d: str) -> DataFrame:
    return models.price_anomalies(tables.product_write(spark, d))


def record_typed_invoices(spark: SparkSession, d: str) -> DataFrame:
    """Record every typed invoice into new stores; the stored per-product state."""
    stores = new_stores(spark, "typed")
    record_typed(stores, tables.invoice_doc(spark, d))
    return stores.state()


# The week from 2026-06-15, whose batches are withdrawn by default.
WITHDRAWN_BATCHES = (3960, 4127)


def withdraw_deliveries(spark: SparkSession, d: str) -> DataFrame:
    """Record every typed invoice, then take a week's batches back out; the stored per-product state."""
    stores = new_stores(spark, "withdraw")
    record_typed(stores, tables.invoice_doc(spark, d))
    stores.withdraw(F.col("batch_id").between(*WITHDRAWN_BATCHES))
    return stores.state()


def record_both_feeds(spark: SparkSession, d: str) -> DataFrame:
    """Record text and typed invoices into the same new stores at once; the stored per-product state."""
    stores = new_stores(spark, "feeds")
    writers = [
        lambda: ingest_raw(stores, tables.invoice_body(spark, d)),
        lambda: record_typed(stores, tables.invoice_doc(spark, d)),
    ]
    with ThreadPoolExecutor(len(writers)) as pool:
        for run in [pool.submit(writer) for writer in writers]:
            run.result()
    return stores.state()


# The batch with which the second session of resume_lasting_stores begins.
RESUMED_FROM_BATCH = 2200


def resume_lasting_stores(spark: SparkSession, d: str) -> DataFrame:
    """Record invoices in two sessions that share only the stores' place; the most-bought product after each."""
    database, location = new_namespace_name("lasting"), new_run_dir(spark, "lasting")
    early = F.coalesce(F.col("batch_id") < F.lit(RESUMED_FROM_BATCH), F.lit(False))
    winners = []
    for run, (session, part) in enumerate([(spark, early), (spark.newSession(), ~early)], start=1):
        stores = InvoiceStores(session, database, location).create()
        ingest_raw(stores, tables.invoice_body(session, d).where(part))
        winner = mb.most_bought_product(stores.items(), stores.products())
        path = f"{location}/most_bought_{run}"
        winner.select(F.lit(run).alias("run"), "productname", "total_quantity", "price").write.parquet(path)
        winners.append(path)
    return spark.read.schema("run INT, productname STRING, total_quantity BIGINT, price DOUBLE").parquet(*winners)


def historical_revenue(spark: SparkSession, d: str) -> DataFrame:
    """Stored line items at the prices of their time, per product and month."""
    return prices.historical_revenue(tables.invoice_item(spark, d), tables.product_write(spark, d))


def append_invoice_items(spark: SparkSession, d: str) -> DataFrame:
    """Record every typed invoice into new stores; the stored line items."""
    stores = new_stores(spark, "items")
    record_typed(stores, tables.invoice_doc(spark, d))
    return stores.items().select("id", "batch_id", "invoice_seq", "pos", "productname", "quantity")


def init_invoice_stores(spark: SparkSession, d: str) -> DataFrame:
    """Create the stores, record every typed invoice, create them again; count the rows."""
    stores = new_stores(spark, "init")
    record_typed(stores, tables.invoice_doc(spark, d))
    stores.create()
    return stores.row_counts()


# -- streams over the tables ----------------------------------------------------

def _state_partitions(spark: SparkSession) -> int:
    """State partitions for a new stateful stream, which keeps them for good."""
    return task_count(spark)


def _run_twice(start) -> None:
    """Run a stream to the end of its input, then restart it from its checkpoint."""
    for _ in range(2):
        query = start()
        query.awaitTermination()


def stream_product_totals(spark: SparkSession, d: str) -> DataFrame:
    run = new_run_dir(spark, "stream-totals")
    _run_twice(lambda: stream_state.start_product_totals(
        tables.stream_table(spark, d, "invoice_item"), f"{run}/totals", f"{run}/checkpoint",
        state_partitions=_state_partitions(spark)))
    return stream_state.read_product_totals(spark, f"{run}/totals")


def stream_most_bought(spark: SparkSession, d: str) -> DataFrame:
    run = new_run_dir(spark, "stream-top")
    _run_twice(lambda: stream_state.start_most_bought(
        tables.stream_table(spark, d, "invoice_item"), tables.catalogue(spark, d), f"{run}/winner", f"{run}/checkpoint",
        state_partitions=_state_partitions(spark)))
    return stream_state.read_most_bought(spark, f"{run}/winner")


def stream_latest_prices(spark: SparkSession, d: str) -> DataFrame:
    run = new_run_dir(spark, "stream-prices")
    _run_twice(lambda: stream_state.start_latest_prices(
        tables.stream_table(spark, d, "product_write"), f"{run}/prices", f"{run}/checkpoint",
        state_partitions=_state_partitions(spark)))
    return stream_state.read_latest_prices(spark, f"{run}/prices")


def stream_rejects(spark: SparkSession, d: str) -> DataFrame:
    run = new_run_dir(spark, "stream-rejects")
    _run_twice(lambda: stream_ingest.start_reject_stream(
        tables.stream_table(spark, d, "invoice_body"), f"{run}/quarantine", f"{run}/checkpoint"))
    return stream_ingest.read_quarantine(spark, f"{run}/quarantine").select("invoice_seq", "batch_id", "error", "body")


def stream_typed_ingest(spark: SparkSession, d: str) -> DataFrame:
    stores = new_stores(spark, "stream-typed")
    checkpoint = f"{stores.location}/_checkpoint"
    _run_twice(lambda: stream_ingest.start_typed_stream(
        spark, tables.stream_table(spark, d, "invoice_doc"), stores, checkpoint))
    return stores.state()


def stream_ingest_once(spark: SparkSession, d: str) -> DataFrame:
    """Stream all text invoices into new stores, each repeated one once; the stored per-product state."""
    stores = new_stores(spark, "stream-once")
    checkpoint = f"{stores.location}/_checkpoint"
    _run_twice(lambda: stream_ingest.start_once_stream(
        spark, tables.stream_table(spark, d, "invoice_body"), stores, checkpoint))
    return stores.state()


def stream_hourly_quantity(spark: SparkSession, d: str) -> DataFrame:
    run = new_run_dir(spark, "stream-hourly")
    _run_twice(lambda: stream_state.start_hourly_quantity(
        tables.stream_table(spark, d, "invoice_doc"), f"{run}/hourly", f"{run}/checkpoint",
        state_partitions=_state_partitions(spark)))
    return stream_state.read_hourly_quantity(spark, f"{run}/hourly")
