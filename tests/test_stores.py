"""Stores: idempotent setup, last-write-wins upserts, batch replays, quarantine."""

import pytest
from pyspark.sql import functions as F

from invoicelake.jobs import new_stores
from invoicelake.plans.ingest import ingest_raw, record_typed
from invoicelake.session import task_count
from invoicelake.sources.stores import ITEMS, REJECTS
from tests.helpers import invoice

INVOICE_COLUMNS = (
    "invoice_seq long, batch_id long, items array<struct<productJSON:struct<name:string,price:double>,quantity:int>>"
)


def raw(spark, batch, *bodies):
    return spark.createDataFrame(
        [(seq, batch, b) for seq, b in enumerate(bodies)], "invoice_seq long, batch_id long, body string"
    )


def typed(spark, batch, *lines):
    items = [((name, price), quantity) for name, price, quantity in lines]
    return spark.createDataFrame([(0, batch, items)], INVOICE_COLUMNS)


def state(stores):
    return sorted(tuple(r) for r in stores.state().collect())


def ids(stores):
    return sorted(r.id for r in stores.items().collect())


def test_setup_is_idempotent(spark):
    stores = new_stores(spark, "t1")
    ingest_raw(stores, raw(spark, 0, invoice(("a", 1.0, 1))))
    before = sorted(tuple(r) for r in stores.row_counts().collect())
    stores.create()
    assert sorted(tuple(r) for r in stores.row_counts().collect()) == before == [("invoiceitem", 1), ("product", 1)]


def test_upsert_and_replay(spark):
    stores = new_stores(spark, "t2")
    b0 = raw(spark, 0, invoice(("a", 1.0, 1), ("b", 2.0, 1)))
    b1 = raw(spark, 1, invoice(("a", 5.0, 1), ("c", 3.0, 1)))
    ingest_raw(stores, b0)
    ingest_raw(stores, b1)
    expected = [("a", 5.0, 2, 2), ("b", 2.0, 1, 1), ("c", 3.0, 1, 1)]
    assert state(stores) == expected
    first_ids = ids(stores)
    assert len(set(first_ids)) == 4
    ingest_raw(stores, b0)
    assert state(stores) == expected
    assert ids(stores) == first_ids


def test_a_batch_too_large_for_one_file_is_recorded_whole(spark, monkeypatch):
    monkeypatch.setattr("invoicelake.sources.stores.FILE_ROWS", 10)
    stores = new_stores(spark, "large_batch")
    ingest_raw(stores, raw(spark, 0, *[invoice(("a", 1.0, 1), ("b", 2.0, 3))] * 30, *["no invoice"] * 20))
    assert state(stores) == [("a", 1.0, 30, 30), ("b", 2.0, 90, 30)]
    assert stores.rejects().count() == 20
    assert len(set(ids(stores))) == 60
    assert stores.log(ITEMS).select(F.input_file_name()).distinct().count() > 1


def test_opening_existing_stores_does_not_list_their_logs(spark, monkeypatch):
    stores = new_stores(spark, "opened_again")
    ingest_raw(stores, raw(spark, 0, invoice(("a", 1.0, 1))))
    monkeypatch.setattr(stores, "_current_sql", lambda log: pytest.fail(f"{log} is read"))
    stores.create()
    assert state(stores) == [("a", 1.0, 1, 1)]


def test_many_batch_folders_are_listed_in_few_tasks(spark):
    stores = new_stores(spark, "many_folders")
    batches = spark.range(60).select(F.lit(0).cast("long").alias("invoice_seq"), F.col("id").alias("batch_id"), F.lit("no invoice").alias("body"))
    ingest_raw(stores, batches)
    threshold, group = "spark.sql.sources.parallelPartitionDiscovery.threshold", "listing of many folders"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "1")
    spark.sparkContext.setJobGroup(group, group)
    try:
        rejects = stores.rejects()
    finally:
        spark.conf.set(threshold, before)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    stages = [status.getStageInfo(s) for job in status.getJobIdsForGroup(group) for s in status.getJobInfo(job).stageIds]
    assert stages and max(stage.numTasks for stage in stages) <= task_count(spark)
    assert rejects.count() == 60


def test_stop_between_writes_then_retry(spark):
    stores = new_stores(spark, "t5")
    batch = raw(spark, 3, invoice(("a", 1.0, 2)), invoice(("b", 4.0, 1)))
    ingest_raw(stores, batch, steps=("quarantine", "products"))
    assert stores.items().count() == 0
    ingest_raw(stores, batch)
    assert state(stores) == [("a", 1.0, 2, 1), ("b", 4.0, 1, 1)]


def test_rejected_invoice_writes_nothing(spark):
    stores = new_stores(spark, "t6")
    good = invoice(("a", 1.5, 2))
    # A second line without a name rejects the whole invoice, sibling "b" included.
    bad = '{"items":[{"productJSON":{"name":"b","price":1.0},"quantity":1},{"productJSON":{"price":1.0},"quantity":1}]}'
    ingest_raw(stores, raw(spark, 0, good, bad))
    assert state(stores) == [("a", 1.5, 2, 1)]
    rejects = [(r.invoice_seq, r.error, r.batch_id) for r in stores.rejects().collect()]
    assert rejects == [(1, "missing_name", 0)]
    ingest_raw(stores, raw(spark, 0, good, bad))
    assert stores.rejects().count() == 1


def test_resent_invoices_count_again(spark):
    stores = new_stores(spark, "t4")
    ingest_raw(stores, raw(spark, 0, invoice(("a", 1.0, 2))))
    ingest_raw(stores, raw(spark, 1, invoice(("a", 1.0, 2))))
    assert state(stores) == [("a", 1.0, 4, 2)]
    assert len(set(ids(stores))) == 2


def test_old_batch_replayed_late_keeps_newer_price(spark):
    stores = new_stores(spark, "late")
    ingest_raw(stores, raw(spark, 5, invoice(("a", 9.0, 1))))
    ingest_raw(stores, raw(spark, 2, invoice(("a", 1.0, 1))))
    assert state(stores) == [("a", 9.0, 2, 2)]


def test_typed_record_splits_give_same_state(spark, small_dir):
    from invoicelake.sources import tables

    docs = tables.invoice_doc(spark, small_dir)
    whole = new_stores(spark, "whole")
    record_typed(whole, docs)
    split = new_stores(spark, "split")
    middle = docs.agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    record_typed(split, docs.where(F.col("batch_id") > middle))
    record_typed(split, docs.where(F.col("batch_id") <= middle))
    assert state(whole) == state(split)
    total = docs.select(F.explode("items").alias("i")).where(F.col("i").isNotNull())
    assert whole.items().count() <= total.count()


def test_compaction_leaves_one_file_per_batch(spark):
    stores = new_stores(spark, "small_files")
    for writer in ("north", "south", "west"):
        invoices = [(seq, seq % 5, invoice((f"p{seq % 7}", 1.0, seq))) for seq in range(40)]
        ingest_raw(stores, spark.createDataFrame(invoices, "invoice_seq long, batch_id long, body string").repartition(4), writer=writer)
    before = sorted(tuple(r) for r in stores.items().collect())
    assert len(before) == 120 and len(stores.items().inputFiles()) >= 15
    for _ in range(2):
        stores.compact()
        assert sorted(tuple(r) for r in stores.items().collect()) == before
        newest = stores._current_commits(ITEMS).select("attempt").distinct().collect()
        assert len(newest) == 1
        assert sorted(n for b, n in folders(spark, stores, ITEMS, newest[0].attempt)) == [1] * 5


def test_replay_hides_older_attempts_without_deleting_them(spark):
    stores = new_stores(spark, "attempts")
    batch = raw(spark, 7, invoice(("a", 1.0, 2)), invoice(("b", 3.0, 1)))
    ingest_raw(stores, batch)
    assert stores.superseded_attempts().count() == 0
    ingest_raw(stores, batch)
    log = stores.log(ITEMS)
    assert log.select("attempt").distinct().count() == 2
    assert log.count() == 4 and stores.items().count() == 2
    assert {r.store for r in stores.superseded_attempts().collect()} == {"product_log", "invoiceitem_log", "quarantine"}
    views = sorted(tuple(r) for r in spark.sql(
        f"SELECT p.productname, p.price, sum(i.quantity), count(*) FROM {stores.database}.product p "
        f"JOIN {stores.database}.invoiceitem i USING (productname) GROUP BY 1, 2").collect())
    assert views == state(stores) == [("a", 1.0, 2, 1), ("b", 3.0, 1, 1)]
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        stores.items().explain(mode="formatted")
    assert "dynamicpruning" in out.getvalue().lower()


def test_store_compaction_keeps_state(spark):
    stores = new_stores(spark, "compact_store")
    for b in range(3):
        ingest_raw(stores, raw(spark, b, invoice(("a", 1.0 + b, 2)), invoice(("b", 3.0, b))))
        ingest_raw(stores, raw(spark, b, invoice(("a", 1.0 + b, 2)), "{broken"))
    record_typed(stores, typed(spark, 1, ("c", 2.0, 5)))
    before, before_ids, rejects = state(stores), ids(stores), sorted(tuple(r) for r in stores.rejects().collect())
    for _ in range(2):
        stores.compact()
        assert state(stores) == before and ids(stores) == before_ids
        assert sorted(tuple(r) for r in stores.rejects().collect()) == rejects
    # All attempts but the last copy of each log can go.
    kept = stores.commits().select("store", "attempt").distinct().count() - stores.superseded_attempts().count()
    assert kept == 3


def test_batch_written_again_during_compaction_stays_ahead(spark, monkeypatch):
    stores = new_stores(spark, "compact_race")
    ingest_raw(stores, raw(spark, 1, invoice(("a", 1.0, 1))))
    write_commits = stores._write_commits

    def write_first(*copied):
        monkeypatch.setattr(stores, "_write_commits", write_commits)
        ingest_raw(stores, raw(spark, 1, invoice(("b", 2.0, 2))))
        write_commits(*copied)

    monkeypatch.setattr(stores, "_write_commits", write_first)
    stores.compact()
    assert state(stores) == [("b", 2.0, 2, 1)]


def test_write_stopped_before_its_commit_is_not_seen(spark, monkeypatch):
    stores = new_stores(spark, "stopped")
    ingest_raw(stores, raw(spark, 1, invoice(("a", 1.0, 1))))

    def stop(*_):
        raise InterruptedError

    monkeypatch.setattr(stores, "commit", stop)
    with pytest.raises(InterruptedError):
        ingest_raw(stores, raw(spark, 1, invoice(("a", 9.0, 9)), "{broken"))
    monkeypatch.undo()
    assert state(stores) == [("a", 1.0, 1, 1)] and stores.rejects().count() == 0
    ingest_raw(stores, raw(spark, 1, invoice(("a", 9.0, 9)), "{broken"))
    assert state(stores) == [("a", 9.0, 9, 1)] and stores.rejects().count() == 1


def test_writers_keep_their_own_rows_of_a_batch(spark):
    stores = new_stores(spark, "feeds")
    record_typed(stores, typed(spark, 1, ("a", 5.0, 10)))
    ingest_raw(stores, raw(spark, 1, invoice(("a", 1.0, 1), ("b", 2.0, 1))))
    record_typed(stores, typed(spark, 1, ("a", 6.0, 20)))
    # Typed invoices come after text ones of the same batch, whichever is written last.
    assert state(stores) == [("a", 6.0, 21, 2), ("b", 2.0, 1, 1)]
    assert len(set(ids(stores))) == 3


def test_new_namespace_over_existing_location_sees_the_rows(spark):
    from invoicelake.session import new_namespace_name
    from invoicelake.sources.stores import InvoiceStores

    first = new_stores(spark, "reattach")
    ingest_raw(first, raw(spark, 4, invoice(("a", 2.0, 3))))
    again = InvoiceStores(spark, new_namespace_name("reattach"), first.location).create()
    assert state(again) == state(first) == [("a", 2.0, 3, 1)]
    assert again.max_batch_id() == 4


def test_replay_that_leaves_a_batch_empty_replaces_it(spark):
    stores = new_stores(spark, "emptied")
    ingest_raw(stores, raw(spark, 1, invoice(("a", 1.0, 1))))
    ingest_raw(stores, raw(spark, 2, invoice(("b", 2.0, 2))))
    # The same batch 2 sent again, now holding only a broken (made-up) body.
    ingest_raw(stores, raw(spark, 2, "{broken"))
    assert state(stores) == [("a", 1.0, 1, 1)]
    assert [(r.batch_id, r.error) for r in stores.rejects().collect()] == [(2, "malformed_json")]
    counts = dict((r.table_name, r.row_count) for r in stores.row_counts().collect())
    assert counts == {"product": 1, "invoiceitem": 1}


def folders(spark, stores, log, attempt=None):
    """``batch_id`` of every folder with rows, in the order written, and its number of files."""
    files = spark.read.parquet(f"{stores.location}/{log}").select("attempt", "batch_id", F.input_file_name().alias("file"))
    files = files if attempt is None else files.where(F.col("attempt") == attempt)
    found = files.groupBy("attempt", "batch_id").agg(F.countDistinct("file").alias("files"), F.min("file").alias("file")).collect()
    for r in found:
        assert f"/attempt={r.attempt}/batch_id={r.batch_id}/" in r.file
    return sorted((r.batch_id, r.files) for r in found)


def test_line_items_and_rejects_lie_in_batch_folders(spark):
    stores = new_stores(spark, "folders")
    bodies = [(seq, batch, body) for batch in (3, 4, 9) for seq, body in enumerate([invoice(("a", 1.0, batch), ("b", 2.0, 1)), invoice(("a", 1.0, 1))])]
    # A made-up broken body; only batches 4 and 9 have rejects.
    bodies += [(7, 4, "{broken"), (7, 9, "{broken"), (8, 9, "")]
    ingest_raw(stores, spark.createDataFrame(bodies, "invoice_seq long, batch_id long, body string").repartition(5))
    assert folders(spark, stores, ITEMS) == [(3, 1), (4, 1), (9, 1)]
    assert folders(spark, stores, REJECTS) == [(4, 1), (9, 1)]
    before = {r.batch_id: r.n for r in stores.items().groupBy("batch_id").agg(F.sum("quantity").alias("n")).collect()}
    ingest_raw(stores, raw(spark, 4, invoice(("a", 1.0, 50))))
    assert folders(spark, stores, ITEMS) == [(3, 1), (4, 1), (4, 1), (9, 1)]
    after = {r.batch_id: r.n for r in stores.items().groupBy("batch_id").agg(F.sum("quantity").alias("n")).collect()}
    assert after == before | {4: 50}
    assert [r.batch_id for r in stores.rejects().collect()] == [9, 9]
