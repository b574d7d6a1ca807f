"""Streams end in the same state as batch runs, across stops and restarts."""

import datetime
import os

from pyspark.sql import functions as F

from invoicelake import schemas
from invoicelake.jobs import new_stores
from invoicelake.operators.aggregates import quantity_by_product
from invoicelake.operators.prices import latest_prices
from invoicelake.plans.ingest import ingest_raw, record_typed
from invoicelake.session import new_run_dir
from invoicelake.sources.tables import stream_table
from invoicelake.streaming import ingest as stream_ingest
from invoicelake.streaming import state as stream_state
from tests.helpers import invoice


def land(folder, name, lines, mtime):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))
    os.utime(path, (mtime, mtime))


def test_file_stream_matches_batch_after_restart(spark):
    run = new_run_dir(spark, "stream-test")
    folder = f"{run}/in"
    # Made-up deliveries; "oops" is a deliberately broken line.
    files = [
        ("landing/dt=2026-01-05/hour=00/a.jsonl", [invoice(("a", 1.0, 2)), invoice(("b", 2.0, 1))]),
        ("landing/dt=2026-01-05/hour=01/a.jsonl", [invoice(("a", 4.0, 1)), "{}", "oops"]),
        ("landing/dt=2026-01-05/hour=02/a.jsonl", [invoice(("b", 7.0, 3), ("a", 5.0, 1))]),
    ]
    stores = new_stores(spark, "stream_test")
    checkpoint = f"{run}/checkpoint"
    for i, (name, lines) in enumerate(files[:2]):
        land(folder, name, lines, 1_700_000_000 + i)
    stream_ingest.start_invoice_file_stream(spark, folder, stores, checkpoint, max_files_per_trigger=1).awaitTermination()
    land(folder, files[2][0], files[2][1], 1_700_000_100)
    stream_ingest.start_invoice_file_stream(spark, folder, stores, checkpoint, max_files_per_trigger=1).awaitTermination()
    streamed = sorted(tuple(r) for r in stores.state().collect())

    batch = new_stores(spark, "stream_batch")
    rows = [(seq, b, line) for b, (_, lines) in enumerate(files) for seq, line in enumerate(lines)]
    ingest_raw(batch, spark.createDataFrame(rows, "invoice_seq long, batch_id long, body string"))
    assert streamed == sorted(tuple(r) for r in batch.state().collect())
    assert streamed == [("a", 5.0, 4, 3), ("b", 7.0, 4, 2)]


def test_two_streams_taking_turns_lose_nothing(spark):
    run = new_run_dir(spark, "two-streams")
    stores = new_stores(spark, "two_streams")
    for turn in range(3):
        for name in ("a", "b"):
            # Made-up deliveries: each turn, each stream gets one invoice of one line.
            land(f"{run}/{name}", f"dt=2026-01-05/hour=0{turn}/x.jsonl", [invoice((name, 1.0 + turn, 1))], 1_700_000_000 + turn)
            stream_ingest.start_invoice_file_stream(spark, f"{run}/{name}", stores, f"{run}/checkpoint-{name}").awaitTermination()
    assert sorted(tuple(r) for r in stores.state().collect()) == [("a", 3.0, 3, 3), ("b", 3.0, 3, 3)]
    assert stores.items().select("id").distinct().count() == 6


def test_totals_and_prices_streams_survive_restart(spark, small_dir):
    from invoicelake.sources import tables

    run = new_run_dir(spark, "state-test")
    items = tables.invoice_item(spark, small_dir)
    writes = tables.product_write(spark, small_dir)
    # Deliver newer batches first, so the price stream sees writes out of order.
    middle = writes.agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    for name, df in (("items", items), ("writes", writes)):
        df.where(F.col("batch_id") > middle).write.parquet(f"{run}/{name}/a")

    def totals_query():
        src = spark.readStream.schema(schemas.INVOICE_ITEM).parquet(f"{run}/items/*")
        return stream_state.start_product_totals(src, f"{run}/totals", f"{run}/ck_totals")

    def prices_query():
        src = spark.readStream.schema(schemas.PRODUCT_WRITE).parquet(f"{run}/writes/*")
        return stream_state.start_latest_prices(src, f"{run}/prices", f"{run}/ck_prices")

    totals_query().awaitTermination()
    prices_query().awaitTermination()
    for name, df in (("items", items), ("writes", writes)):
        df.where(F.col("batch_id") <= middle).write.parquet(f"{run}/{name}/b")
    totals_query().awaitTermination()
    prices_query().awaitTermination()

    got_totals = sorted(tuple(r) for r in stream_state.read_product_totals(spark, f"{run}/totals").collect())
    assert got_totals == sorted(tuple(r) for r in quantity_by_product(items).collect())
    got_prices = sorted(tuple(r) for r in stream_state.read_latest_prices(spark, f"{run}/prices").collect())
    assert got_prices == sorted(tuple(r) for r in latest_prices(writes).collect())


def test_hourly_stream_drops_invoices_behind_the_watermark(spark):
    import datetime

    run = new_run_dir(spark, "hourly-test")
    schema = ("invoice_seq long, batch_id long, received_at timestamp, "
              "items array<struct<productJSON:struct<name:string,price:double>,quantity:int>>")

    def doc(seq, hour, minute, qty):
        return (seq, 0, datetime.datetime(2026, 1, 2, hour, minute), [(("a", 1.0), qty)])

    deliveries = [
        [doc(1, 10, 5, 1), doc(2, 11, 30, 2), doc(3, 12, 10, 4)],
        [doc(4, 16, 0, 16)],
        [doc(5, 9, 0, 100), doc(6, 15, 30, 8), doc(7, 20, 0, 32)],
    ]
    for i, rows_ in enumerate(deliveries):
        spark.createDataFrame(rows_, schema).coalesce(1).write.parquet(f"{run}/in/p{i}")
        for name in os.listdir(f"{run}/in/p{i}"):
            os.utime(f"{run}/in/p{i}/{name}", (1_700_000_000 + i, 1_700_000_000 + i))
    source = (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
              .option("maxFilesPerTrigger", 1).option("pathGlobFilter", "*.parquet").parquet(f"{run}/in"))
    def hours(name, **settings):
        stream_state.start_hourly_quantity(source, f"{run}/{name}", f"{run}/{name}-ck", **settings).awaitTermination()
        rows = stream_state.read_hourly_quantity(spark, f"{run}/{name}").collect()
        return sorted((r.hour_start.hour, r.total_quantity) for r in rows)

    # The third delivery is checked against the watermark reached before it
    # (12:10 - 2h = 10:10): 09:00 is dropped, 15:30 still joins its hour.
    closed = [(10, 1), (11, 2), (12, 4), (15, 8), (16, 16), (20, 32)]
    assert hours("short", watermark="2 hours") == closed
    # By default the watermark lies behind all late invoices, so none is dropped.
    assert hours("default") == [(9, 100), *closed]


def test_tables_stream_from_a_file_or_a_folder(spark, small_dir):
    run = new_run_dir(spark, "stream-folder").removeprefix("file:")
    items = spark.read.parquet(f"{small_dir}/invoice_item.parquet")
    items.repartition(5).write.parquet(f"{run}/parts/invoice_item.parquet")
    expected = sorted(tuple(r) for r in quantity_by_product(items).collect())
    for i, folder in enumerate((small_dir, f"{run}/parts")):
        start = lambda: stream_state.start_product_totals(
            stream_table(spark, folder, "invoice_item", max_files_per_trigger=2), f"{run}/totals{i}", f"{run}/checkpoint{i}"
        )
        for _ in range(2):
            start().awaitTermination()
        assert sorted(tuple(r) for r in stream_state.read_product_totals(spark, f"{run}/totals{i}").collect()) == expected


def test_repeats_within_a_day_are_recorded_once_in_any_split(spark):
    start = datetime.datetime(2026, 2, 1, 12, tzinfo=datetime.timezone.utc)
    # Hours after the start at which the same (made-up) text was received, in the order of arrival.
    hours = [0, 24, 49, 73, -24, 97.5, 120, 200]
    rows = [(seq, seq // 2, start + datetime.timedelta(hours=h), invoice(("a", 1.0, 1))) for seq, h in enumerate(hours)] + [(9, 4, start, invoice(("b", 1.0, 1)))]
    expected = []
    for i, (_, _, at, body) in enumerate(rows):
        expected.append(any(b == body and abs(t - at) <= datetime.timedelta(days=1) for _, _, t, b in rows[:i]))
    assert True in expected and False in expected
    schema = "invoice_seq long, batch_id long, received_at timestamp, body string"
    for cuts in ([9], [2, 5, 9]):
        stores = new_stores(spark, "once")
        folder = f"{stores.location}/_delivered"
        at = 0
        for cut in cuts:
            spark.createDataFrame(rows[at:cut], schema).coalesce(1).write.mode("append").parquet(folder)
            stream = spark.readStream.schema(schema).parquet(folder)
            stream_ingest.start_once_stream(spark, stream, stores, f"{stores.location}/_checkpoint").awaitTermination()
            at = cut
        kept = sorted(r.invoice_seq for r in stores.items().collect())
        assert kept == [row[0] for row, repeated in zip(rows, expected) if not repeated]


def test_a_typed_micro_batch_too_large_for_one_file_is_recorded_whole(spark, small_dir, monkeypatch):
    monkeypatch.setattr("invoicelake.sources.stores.FILE_ROWS", 100)
    stores = new_stores(spark, "large_typed")
    invoices = stream_table(spark, small_dir, "invoice_doc")
    stream_ingest.start_typed_stream(spark, invoices, stores, f"{stores.location}/_checkpoint").awaitTermination()
    batch = new_stores(spark, "typed_batch")
    monkeypatch.undo()
    record_typed(batch, spark.read.schema(schemas.INVOICE_DOC).parquet(f"{small_dir}/invoice_doc.parquet"), batch_id=0)
    assert sorted(map(tuple, stores.state().collect())) == sorted(map(tuple, batch.state().collect()))


def test_many_files_are_listed_in_few_tasks(spark):
    run = new_run_dir(spark, "many-files")
    # Made-up deliveries: one invoice of one line each.
    for i in range(60):
        land(f"{run}/in", f"landing/dt=2026-01-05/hour={i % 24:02d}/{i}.jsonl", [invoice(("a", 1.0, 1))], 1_700_000_000 + i)
    threshold = "spark.sql.sources.parallelPartitionDiscovery.threshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "32")
    stores = new_stores(spark, "many_files")
    try:
        query = stream_ingest.start_invoice_file_stream(spark, f"{run}/in", stores, f"{run}/checkpoint")
        query.awaitTermination()
    finally:
        spark.conf.set(threshold, before)
    status = spark.sparkContext.statusTracker()
    jobs = [status.getJobInfo(job) for job in status.getJobIdsForGroup(str(query.runId))]
    stages = [status.getStageInfo(stage) for job in jobs for stage in job.stageIds]
    assert max(stage.numTasks for stage in stages if stage) < 60
    assert [tuple(r) for r in stores.state().collect()] == [("a", 1.0, 60, 60)]
