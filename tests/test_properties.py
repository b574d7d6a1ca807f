"""Properties on generated invoices, against a plain-Python model of the rules."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from invoicelake.functions.json_codec import invoice_json, parse_invoices
from invoicelake.jobs import new_stores
from invoicelake.plans.ingest import ingest_raw

# Names that differ only by case, spacing or Unicode form are distinct products.
NAMES = ["a", "A", "a ", " a", "b", "é", "é", "ß"]
lines = st.tuples(
    st.sampled_from(NAMES),
    st.one_of(st.none(), st.floats(min_value=-5, max_value=1e7, allow_nan=False)),
    st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1)),
)
invoices = st.lists(st.lists(lines, max_size=4), min_size=1, max_size=8)
SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


def body(inv):
    return json.dumps({"items": [{"productJSON": {"name": n, "price": p}, "quantity": q} for n, p, q in inv]})


def model(batches):
    """Expected state: last price in (batch, seq, pos) order, exact sums, line counts."""
    state = {}
    for inv in (inv for batch in batches for inv in batch):
        for name, price, qty in inv:
            _, total, count = state.get(name, (0.0, 0, 0))
            state[name] = (0.0 if price is None else price, total + (qty or 0), count + 1)
    return sorted((n, p, t, c) for n, (p, t, c) in state.items())


def frame(spark, batches):
    rows = [(seq, b, body(inv)) for b, batch in enumerate(batches) for seq, inv in enumerate(batch)]
    return spark.createDataFrame(rows, "invoice_seq long, batch_id long, body string")


@SETTINGS
@given(invs=invoices, cut=st.integers(min_value=0, max_value=8))
def test_batches_in_any_split_match_the_model(spark, invs, cut):
    cut = min(cut, len(invs))
    batches = [b for b in (invs[:cut], invs[cut:]) if b]
    one = new_stores(spark, "prop_one")
    ingest_raw(one, frame(spark, [invs]))
    split = new_stores(spark, "prop_split")
    for b, batch in enumerate(batches):
        rows = [(seq, b, body(inv)) for seq, inv in enumerate(batch)]
        ingest_raw(split, spark.createDataFrame(rows, "invoice_seq long, batch_id long, body string"))
    expected = model(batches)
    assert sorted(tuple(r) for r in one.state().collect()) == model([invs])
    assert sorted(tuple(r) for r in split.state().collect()) == expected


@SETTINGS
@given(invs=invoices)
def test_json_round_trip(spark, invs):
    parsed = parse_invoices(frame(spark, [invs]))
    again = parse_invoices(parsed.select("invoice_seq", "batch_id", invoice_json(F.col("items")).alias("body")))
    first = sorted((r.invoice_seq, r["items"]) for r in parsed.collect())
    second = sorted((r.invoice_seq, r["items"]) for r in again.collect())
    assert first == second
    assert all(r.error is None for r in parsed.collect())
