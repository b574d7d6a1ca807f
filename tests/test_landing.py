"""Reading landing folders: arrival numbering independent of how files are split."""

import os

from pyspark.sql import functions as F

from invoicelake.functions.calendar import batch_from_landing_path
from invoicelake.plans.ingest import ingest_files
from invoicelake.jobs import new_stores
from invoicelake.session import new_run_dir
from invoicelake.sources.landing import read_invoice_files
from tests.helpers import invoice


def write_files(folder, files):
    for name, lines in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("".join(line + "\n" for line in lines))


def expected_rows(files):
    out = []
    for name in sorted(files):
        for i, line in enumerate(files[name]):
            out.append((len(out), name, i, line))
    return out


def test_numbering_across_blocks(spark):
    folder = new_run_dir(spark, "landing-test")
    # Made-up files, with an empty line and two lines that are not invoices.
    files = {
        "landing/dt=2026-01-05/hour=01/inv-000-0001.jsonl": [invoice(("a", 1.0, i)) for i in range(700)],
        "landing/dt=2026-01-05/hour=00/inv-000-0000.jsonl": ["", "  {} ", "x"],
        "landing/dt=2026-01-06/hour=10/inv-001-0000.jsonl": [invoice(("é", 2.0, i)) for i in range(40)],
        "landing/dt=2026-01-06/hour=11/odd name+%41é.jsonl": [invoice(("x", 1.0, 1))],
    }
    write_files(folder, files)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        got = sorted(tuple(r) for r in read_invoice_files(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == expected_rows(files)


def test_batch_from_path(spark):
    df = spark.createDataFrame([("landing/dt=2026-01-05/hour=00/x.jsonl",), ("landing/dt=2026-01-01/hour=23/y",)], "p string")
    assert [r[0] for r in df.select(batch_from_landing_path(F.col("p"))).collect()] == [96, 23]


def test_ingest_from_files(spark):
    folder = new_run_dir(spark, "ingest-test")
    # Made-up files; "{bad" is a deliberately broken line.
    write_files(folder, {
        "landing/dt=2026-01-05/hour=00/a.jsonl": [invoice(("a", 1.0, 2)), "{bad", invoice(("b", 1.0, 1))],
        "landing/dt=2026-01-05/hour=01/a.jsonl": [invoice(("a", 3.0, 1))],
    })
    stores = new_stores(spark, "ingest_test")
    got = sorted(tuple(r) for r in ingest_files(spark, folder, stores).collect())
    assert got == [("a", 3.0, 3, 2), ("b", 1.0, 1, 1)]
    assert [(r.batch_id, r.error) for r in stores.rejects().collect()] == [(96, "malformed_json")]


def test_any_spelling_of_the_folder_and_paths_in_code_point_order(spark, monkeypatch):
    folder = new_run_dir(spark, "landing-order").removeprefix("file:")
    files = {f"{name}/x": ["{}"] for name in ("a b", "a!b", "azb", "a{b", "in2")}
    write_files(f"{folder}/in2", files)
    for spelling in (f"{folder}/in2", f"file:{folder}/in2/", f"{folder}/./in2", f"{folder}/in2/../in2"):
        assert sorted(tuple(r) for r in read_invoice_files(spark, spelling).collect()) == expected_rows(files)


def test_files_outside_batch_folders_are_set_aside(spark):
    folder = new_run_dir(spark, "stray-test").removeprefix("file:")
    write_files(folder, {"dt=2026-01-05/hour=00/a": [invoice(("a", 1.0, 2))], "stray": [invoice(("b", 1.0, 1))]})
    stores = new_stores(spark, "stray_test")
    assert [r.productname for r in ingest_files(spark, folder, stores).collect()] == ["a"]
    assert [(r.batch_id, r.error) for r in stores.rejects().collect()] == [(-1, "no_batch")]
