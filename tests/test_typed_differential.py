"""Generated typed invoices: Spark validation and line extraction agree with the SQL statements."""

import datetime

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from invoicelake import schemas
from invoicelake.operators.lines import (
    EXTRACT_PRODUCTS_SQL,
    VALIDATE_TYPED_INVOICES_SQL,
    accepted_invoices,
    extract_products,
    invoice_lines,
    validate_typed_invoices,
)
from tests.helpers import norm, same_rows

# Made-up typed invoices, faulty on purpose in places.
products = st.one_of(
    st.none(),
    st.tuples(st.one_of(st.none(), st.sampled_from(["", " ", "a", "A", "é"])),
              st.one_of(st.none(), st.floats(min_value=-10, max_value=1e7, allow_nan=False))),
)
items = st.one_of(
    st.none(),
    st.lists(st.one_of(st.none(), st.tuples(products, st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)))),
             max_size=4),
)
docs = st.lists(items, min_size=1, max_size=30)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(invoices=docs)
def test_typed_rules_agree(spark, invoices):
    when = datetime.datetime(2026, 1, 2, 3, 4, 5)
    rows = [(i, i % 3, when, inv) for i, inv in enumerate(invoices)]
    df = spark.createDataFrame(rows, schemas.INVOICE_DOC)
    con = duckdb.connect()
    con.execute(
        "CREATE TABLE invoice_doc (invoice_seq BIGINT, batch_id BIGINT, received_at TIMESTAMP, "
        "items STRUCT(productJSON STRUCT(name VARCHAR, price DOUBLE), quantity INTEGER)[])"
    )

    def as_struct(item):
        if item is None:
            return None
        product, qty = item
        return {"productJSON": None if product is None else {"name": product[0], "price": product[1]}, "quantity": qty}

    con.executemany("INSERT INTO invoice_doc VALUES (?, ?, ?, ?)",
                    [(i, b, t, None if inv is None else [as_struct(x) for x in inv]) for i, b, t, inv in rows])
    for spark_df, sql in ((validate_typed_invoices(df), VALIDATE_TYPED_INVOICES_SQL),
                          (extract_products(invoice_lines(accepted_invoices(df))), EXTRACT_PRODUCTS_SQL)):
        expected = [tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()]
        actual = [tuple(norm(v) for v in r) for r in spark_df.collect()]
        assert same_rows(actual, expected)
