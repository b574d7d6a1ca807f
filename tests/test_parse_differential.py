"""Generated invoice bodies: the Spark parser and the DuckDB statement of the same rules agree."""

import json

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from invoicelake.functions.json_codec import PARSE_INVOICE_BODIES_SQL, parse_invoices
from tests.helpers import norm, same_rows

# Everything below generates made-up invoice text, broken on purpose in places.
numbers = st.one_of(
    st.integers(min_value=-(2**33), max_value=2**33),
    st.floats(min_value=-1e10, max_value=1e10, allow_nan=False).map(lambda f: round(f, 3)),
)
number_like = st.one_of(
    numbers,
    numbers.map(str),
    st.sampled_from(["n/a", "", " 3 ", "1e2", "abc", "+4", ".5", "5.", "--1"]),
    st.none(),
    st.booleans(),
    st.just({"x": 1}),
)
names = st.one_of(st.sampled_from(["a", "A", " a ", "", "é", "tea"]), st.none(), st.just(7))
product = st.one_of(
    st.fixed_dictionaries({"name": names, "price": number_like}),
    st.fixed_dictionaries({"price": number_like}),
    st.fixed_dictionaries({"name": names}),
    st.none(),
    st.just("x"),
)
line = st.one_of(
    st.fixed_dictionaries({"productJSON": product, "quantity": number_like}),
    st.fixed_dictionaries({"quantity": number_like}),
    st.fixed_dictionaries({"productJSON": product, "quantity": number_like, "note": st.just("x")}),
    st.none(),
    st.just(5),
)
documents = st.one_of(
    st.fixed_dictionaries({"items": st.lists(line, max_size=4)}),
    st.fixed_dictionaries({"items": st.one_of(st.none(), st.just(5), st.just({}))}),
    st.just({}),
    st.just([]),
)


def render(doc, cut, pad, tail):
    text = json.dumps(doc, ensure_ascii=bool(cut % 2))
    if cut % 7 == 3:
        text = text[: max(0, len(text) - 3)]
    if pad:
        text = " \t" + text + "\n "
    if tail:
        text = text + " x"
    return text


bodies = st.lists(st.builds(render, documents, st.integers(0, 20), st.booleans(), st.booleans()),
                  min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(texts=bodies)
def test_spark_and_duckdb_parse_alike(spark, texts):
    rows = [(i, 0, t) for i, t in enumerate(texts)]
    got = parse_invoices(spark.createDataFrame(rows, "invoice_seq long, batch_id long, body string")).select(
        "invoice_seq", "batch_id", "error", "items"
    )
    con = duckdb.connect()
    con.execute("CREATE TABLE invoice_body (invoice_seq BIGINT, batch_id BIGINT, body VARCHAR)")
    con.executemany("INSERT INTO invoice_body VALUES (?, ?, ?)", rows)
    expected = [tuple(norm(v) for v in r) for r in con.execute(PARSE_INVOICE_BODIES_SQL).fetchall()]
    actual = [tuple(norm(v) for v in r) for r in got.collect()]
    assert same_rows(actual, expected), (texts, sorted(set(actual) ^ set(expected))[:4])
