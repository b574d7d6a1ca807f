"""End to end: invoice_body written out as landing files, read, ingested, reported."""

import os

import pyarrow.parquet as pq
import pytest

from invoicelake.jobs import new_stores
from invoicelake.plans import ingest
from invoicelake.plans.most_bought import most_bought_product
from invoicelake.session import new_run_dir
from invoicelake.sources.landing import READ_INVOICE_FILES_SQL, read_invoice_files
from tests.helpers import duck, invoice, rows, same_rows


def land_all(tables_dir, folder):
    """Write each file of invoice_body with its lines in order (plain Python; the tables are small)."""
    table = pq.read_table(os.path.join(tables_dir, "invoice_body.parquet"), columns=["file_name", "line_no", "body"])
    files = {}
    for name, line_no, body in zip(*(table.column(c).to_pylist() for c in ("file_name", "line_no", "body"))):
        files.setdefault(name, []).append((line_no, body))
    for name, lines in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("".join(body + "\n" for _, body in sorted(lines)))


@pytest.fixture(scope="module", params=["small", "odd"])
def landed(request, spark, small_dir, odd_dir):
    d = small_dir if request.param == "small" else odd_dir
    folder = new_run_dir(spark, "landed") + "/delivered"
    land_all(d, folder)
    return d, folder


def test_read_matches_arrival_order(spark, landed):
    d, folder = landed
    df = read_invoice_files(spark, folder)
    cols, expected = duck(d, READ_INVOICE_FILES_SQL)
    assert df.columns == cols and same_rows(rows(df), expected)


def test_ingest_and_most_bought_match_sql(spark, landed):
    d, folder = landed
    stores = new_stores(spark, "landed")
    state = ingest.ingest_files(spark, folder, stores)
    cols, expected = duck(d, ingest.INGESTED_STATE_SQL)
    assert state.columns == cols and same_rows(rows(state), expected)
    top = most_bought_product(stores.items(), stores.products())
    cols, expected = duck(d, ingest.INGESTED_MOST_BOUGHT_SQL)
    assert same_rows(rows(top), expected)


def test_files_are_opened_once(spark, tmp_path, monkeypatch):
    folder = tmp_path / "landing" / "dt=2026-01-02" / "hour=03"
    folder.mkdir(parents=True)
    (folder / "a.jsonl").write_text(invoice(("a", 1.0, 2)) + "\n" + invoice(("a", 3.0, 4)) + "\n")
    plans, ingest_raw = [], ingest.ingest_raw

    def seen(stores, raw, *rest):
        plans.append(raw._jdf.queryExecution().executedPlan().toString())
        ingest_raw(stores, raw, *rest)

    monkeypatch.setattr(ingest, "ingest_raw", seen)
    stores = new_stores(spark, "once")
    for batch_id in (None, 7):
        state = ingest.ingest_files(spark, str(tmp_path), stores, batch_id)
    assert [tuple(r) for r in state.collect()] == [("a", 3.0, 12, 4)]
    # The lines were counted for their numbers already, and are read from where they were kept then.
    assert len(plans) == 2 and all("InMemoryTableScan" in plan for plan in plans)
