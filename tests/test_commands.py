"""Commands on lasting stores, the second one under a new namespace as a later session would find them."""

from invoicelake.__main__ import main
from invoicelake.session import new_namespace_name, new_run_dir
from tests.helpers import invoice
from tests.test_landing import write_files


def test_ingest_twice_then_ask_for_the_top_product(spark, capsys, monkeypatch):
    monkeypatch.setattr(type(spark).Builder, "getOrCreate", lambda self: spark)
    run = new_run_dir(spark, "commands").removeprefix("file:")
    # Made-up deliveries of two hours.
    deliveries = {"00": [invoice(("pear", 1.0, 5))], "01": [invoice(("fig", 2.0, 3)), invoice(("fig", 4.0, 3))]}
    for hour, lines in deliveries.items():
        write_files(f"{run}/{hour}", {f"dt=2026-01-05/hour={hour}/a": lines})
        stores = ["--database", new_namespace_name("lasting"), "--location", f"{run}/stores"]
        assert main(["ingest", f"{run}/{hour}", *stores]) == 0
    capsys.readouterr()
    assert main(["top", *stores]) == 0
    shown = capsys.readouterr().out
    assert "fig" in shown and "4.0" in shown and "6" in shown and "pear" not in shown
