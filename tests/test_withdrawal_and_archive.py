"""Batches taken back out of the stores, and months of line items kept as totals."""

import datetime

import pytest
from pyspark.sql import functions as F

from invoicelake.jobs import new_stores
from invoicelake.plans.ingest import ingest_raw, record_typed
from invoicelake.sources.stores import ITEMS, InvoiceStores
from tests.helpers import invoice
from tests.test_stores import raw, state, typed

# Hours from 2026-01-01 to the first of February and of March.
FEBRUARY, MARCH = 31 * 24, 59 * 24


def months(stores):
    return sorted(tuple(r) for r in stores.monthly_totals().collect())


def test_withdrawn_batches_leave_no_trace(spark):
    stores = new_stores(spark, "withdrawn")
    record_typed(stores, typed(spark, 0, ("a", 1.0, 1), ("b", None, 2)))
    record_typed(stores, typed(spark, 1, ("a", 5.0, 1), ("c", 3.0, 1)))
    ingest_raw(stores, raw(spark, 1, invoice(("b", 9.0, 4)), "oops"))  # "oops" is a deliberately broken body.
    for _ in range(2):
        stores.withdraw(F.col("batch_id") == 1)
        assert state(stores) == [("a", 1.0, 1, 1), ("b", 0.0, 2, 1)]
        assert sorted(r.productname for r in stores.products().collect()) == ["a", "b"]
        assert stores.rejects().isEmpty()
    record_typed(stores, typed(spark, 1, ("c", 4.0, 1)))
    assert state(stores) == [("a", 1.0, 1, 1), ("b", 0.0, 2, 1), ("c", 4.0, 1, 1)]


def test_archived_months_keep_their_totals(spark):
    stores = new_stores(spark, "archived")
    record_typed(stores, typed(spark, 5, ("a", 1.0, 2), ("a", 1.0, None), ("b", 1.0, 2**31 - 1)))
    record_typed(stores, typed(spark, FEBRUARY - 1, ("b", 2.0, 2**31 - 1)))
    record_typed(stores, typed(spark, FEBRUARY, ("a", 3.0, 7)))
    unnamed = spark.createDataFrame([("x", 0, 0, None, 1, 6)], "id string, invoice_seq long, pos int, productname string, quantity int, batch_id long")
    stores.write(ITEMS, unnamed, "other", "run-unnamed")
    stores.commit([ITEMS], unnamed.select("batch_id"), "other", "run-unnamed")
    before = state(stores)
    january, february = datetime.date(2026, 1, 1), datetime.date(2026, 2, 1)
    for _ in range(2):
        stores.archive(before="2026-02-01")
        assert months(stores) == [(january, "a", 2, 2, True), (january, "b", 2**32 - 2, 2, True), (february, "a", 7, 1, False)]
        assert state(stores) == before
        assert sorted((r.productname or "", r.batch_id) for r in stores.items().collect()) == [("", 6), ("a", FEBRUARY)]
    # A late batch joins its month, also after the files were rewritten.
    record_typed(stores, typed(spark, 7, ("a", 1.0, 10)))
    stores.compact()
    stores.archive(before="2026-03-01")
    assert months(stores) == [(january, "a", 12, 3, True), (january, "b", 2**32 - 2, 2, True), (february, "a", 7, 1, True)]


@pytest.mark.parametrize("change", [lambda s: s.archive("2026-03-01"), lambda s: s.withdraw(F.col("batch_id") < MARCH)])
def test_a_run_stopped_before_its_commit_changes_nothing(spark, monkeypatch, change):
    stores = new_stores(spark, "stopped")
    record_typed(stores, typed(spark, 5, ("a", 1.0, 2)))
    before = state(stores), months(stores)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(InvoiceStores, "_write_commits", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            change(stores)
    assert (state(stores), months(stores)) == before
    change(stores)
    assert sum(r[2] for r in months(stores) if r[4]) == sum(r[2] for r in months(stores))


def test_empty_stores_have_nothing_to_archive_or_withdraw(spark):
    stores = new_stores(spark, "nothing")
    stores.archive("2026-03-01")
    stores.withdraw(F.lit(True))
    assert months(stores) == state(stores) == []
