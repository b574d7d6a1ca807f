"""Parsing invoice text with the service's defaults, coercions and error codes."""

import json

import pytest
from pyspark.sql import functions as F

from invoicelake.functions.json_codec import invoice_json, parse_invoices, product_json

# Invoice bodies made up for the test, the broken ones broken on purpose.
CASES = [
    ('{"items":[{"productJSON":{"name":"a","price":1.5},"quantity":2}]}', None, [("a", 1.5, 2)]),
    ('{"items":[{"productJSON":{"name":"a"},"quantity":null}]}', None, [("a", 0.0, 0)]),
    ("{}", None, []),
    ('{"items":[]}', None, []),
    ('{"items":[{"productJSON":{"name":"a","price":"1.5"},"quantity":"3"}]}', None, [("a", 1.5, 3)]),
    ('{"items":[{"productJSON":{"name":"a","price":2},"quantity":2.7}]}', None, [("a", 2.0, 2)]),
    ('{"items":[{"productJSON":{"name":"a","price":2},"quantity":-2.7}]}', None, [("a", 2.0, -2)]),
    ('{"items":null}', "null_items", None),
    ('{"items":[null]}', "null_item", None),
    ('{"items":[{"quantity":1}]}', "missing_product", None),
    ('{"items":[{"productJSON":{"name":"","price":1.0},"quantity":1}]}', "missing_name", None),
    ('{"items":[{"productJSON":{"name":"a","price":1.0},"quantity":3000000000}]}', "bad_number", None),
    ('{"items":[', "malformed_json", None),
    ('[{"items":[]}]', "malformed_json", None),
    ('{"items":5}', "malformed_json", None),
    ('{"items":[]}{"x":1}', "malformed_json", None),
    ('{"items":[]},{"x":1}', "malformed_json", None),
    ('{"items":[]} junk}', "malformed_json", None),
    ("{'items':[]}", "malformed_json", None),
    ('{"items":[]},"e":{"x":1}', "malformed_json", None),
    ("null", "malformed_json", None),
    (' {"items":[],"a":{"b":[1,{"c":"}"}]}}\t', None, []),
    ('{"items":[{"productJSON":{"name":"a","price":"free"},"quantity":1}]}', "bad_number", None),
    ('{"items":[],"note":"x"}', None, []),
    ('{"items":[{"productJSON":{"name":"b","price":1.0},"quantity":1},{"productJSON":{"price":1.0},"quantity":1}]}',
     "missing_name", None),
    ("", "malformed_json", None),
    ("   ", "malformed_json", None),
    ("null", "malformed_json", None),
    ('  {"items":[{"quantity":"2","productJSON":{"price":null,"name":"caf\\u00e9"}}]}  ', None, [("café", 0.0, 2)]),
    ('{"items":[{"productJSON":{"name":"  a ","price":1},"quantity":1}]}', None, [("  a ", 1.0, 1)]),
    ('{"items":[{"productJSON":{"name":"a","price":1},"quantity":2147483647}]}', None, [("a", 1.0, 2147483647)]),
    ('{"items":[{"productJSON":{"name":"a","price":1},"quantity":"abc"}]}', "bad_number", None),
    ('{"items":[null, {"productJSON":{"name":"a","price":"x"},"quantity":1}]}', "bad_number", None),
    ('{"items":[{"productJSON":null,"quantity":1}, null]}', "null_item", None),
    ('{"items":{"a":1}}', "malformed_json", None),
    ('{"items":[]} x', "malformed_json", None),
    ('\t{"items":[]}\r', None, []),
    *((f'{{"items":[{{"productJSON":{{"name":"a","price":1}},"quantity":{text}}}]}}', None, [("a", 1.0, whole)]) for text, whole in [
        ("2.9999999999999999999", 2), ('"2.9999999999999999999"', 2), ("-2147483648.9999999999999999999", -2147483648),
        ('"2147483647.9999999999999999999"', 2147483647), ('"29999999999999999999999e-22"', 2), ('"0.00000000000000000000000000012e30"', 120),
        ('"-.5"', 0), ('"5."', 5), ('"0e99999999999999999999"', 0), ('"7e-99999999999999999999"', 0), ('"00012"', 12), ("1e3", 1000), ('" +1.5E+1 "', 15),
    ]),
    *((f'{{"items":[{{"productJSON":{{"name":"a","price":1}},"quantity":{text}}}]}}', "bad_number", None) for text in [
        '"2147483648"', '"-2147483649.0"', '"1e10"', '"1e99999999999999999999"', '"99999999999999999999999999999999999999999999"', '"e5"', '"."',
    ]),
]


def parse_one(spark, body):
    raw = spark.createDataFrame([(0, 0, body)], "invoice_seq long, batch_id long, body string")
    return parse_invoices(raw).first()


@pytest.mark.parametrize("body,error,lines", CASES)
def test_parse(spark, body, error, lines):
    row = parse_one(spark, body)
    assert row.error == error
    if error is None:
        assert [(i.productJSON.name, i.productJSON.price, i.quantity) for i in row["items"]] == lines
    else:
        assert row["items"] is None


def test_one_bad_invoice_does_not_fail_the_batch(spark):
    bodies = [(i, 0, b) for i, (b, _, _) in enumerate(CASES)]
    raw = spark.createDataFrame(bodies, "invoice_seq long, batch_id long, body string")
    got = {r.invoice_seq: r.error for r in parse_invoices(raw).collect()}
    assert got == {i: e for i, (_, e, _) in enumerate(CASES)}


def test_normalised_json_parses_back_to_the_same_invoice(spark):
    good = [(i, 0, b) for i, (b, e, _) in enumerate(CASES) if e is None]
    raw = spark.createDataFrame(good, "invoice_seq long, batch_id long, body string")
    first = parse_invoices(raw)
    again = parse_invoices(first.select("invoice_seq", "batch_id", invoice_json(F.col("items")).alias("body")))
    a = sorted((r.invoice_seq, r["items"]) for r in first.collect())
    b = sorted((r.invoice_seq, r["items"]) for r in again.collect())
    assert a == b and all(r.error is None for r in again.collect())


def test_empty_invoice_becomes_items_list(spark):
    raw = spark.createDataFrame([(0, 0, "{}")], "invoice_seq long, batch_id long, body string")
    body = parse_invoices(raw).select(invoice_json(F.col("items")).alias("b")).first().b
    assert json.loads(body) == {"items": []}


def test_product_document_writes_null_price(spark):
    df = spark.createDataFrame([("é x", None), ("b", 1e7)], "productname string, price double")
    docs = [json.loads(r.b) for r in df.select(product_json(F.col("productname"), F.col("price")).alias("b")).collect()]
    assert docs == [{"name": "é x", "price": None}, {"name": "b", "price": 1e7}]


def test_dirty_table_bodies_are_all_decided(spark, odd_dir):
    from invoicelake.sources import tables

    parsed = parse_invoices(tables.invoice_body(spark, odd_dir).select("invoice_seq", "batch_id", "body"))
    bad = parsed.where(F.col("error").isNull() & F.col("items").isNull()).count()
    inconsistent = parsed.where(F.col("error").isNotNull() & F.col("items").isNotNull()).count()
    assert bad == 0 and inconsistent == 0
