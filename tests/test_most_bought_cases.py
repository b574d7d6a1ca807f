"""Most-bought rules on invoices built in the test: sums not counts, exact names, ties, gaps."""

import pytest
from pyspark.sql import functions as F

from invoicelake.operators.aggregates import quantity_by_product
from invoicelake.operators.ranking import rank_products, top_k_products, top_product
from invoicelake.plans.ingest import latest_per_batch
from invoicelake.plans.most_bought import most_bought_product, most_bought_to_json


def build(spark, invoices):
    """Line items and the last-write price table from invoices of (name, price, qty) lines."""
    lines = [
        (0, seq, pos, n, float(p), int(q))
        for seq, inv in enumerate(invoices)
        for pos, (n, p, q) in enumerate(inv)
    ]
    df = spark.createDataFrame(
        lines, "order_batch long, invoice_seq long, pos int, productname string, price double, quantity int"
    ).withColumn("batch_id", F.col("order_batch"))
    items = df.select("productname", "quantity", "batch_id")
    prices = latest_per_batch(df).select("productname", "price")
    return items, prices


CASES = {
    "sum_not_count": ([[("a", 1, 1)], [("a", 1, 1)], [("b", 2, 5)]], [("b", 2.0, 5)]),
    "sum_not_max": ([[("a", 1, 3)], [("a", 1, 3)], [("b", 2, 5)]], [("a", 1.0, 6)]),
    "exact_names": ([[("a", 1, 2), ("A", 1, 2), ("b", 2, 3)]], [("b", 2.0, 3)]),
    "last_price_wins": ([[("a", 9, 1)], [("a", 1, 1)], [("a", 4, 1)]], [("a", 4.0, 3)]),
    "later_line_in_invoice_wins": ([[("a", 9, 1), ("a", 2, 1)]], [("a", 2.0, 2)]),
    "resent_counts_twice": ([[("a", 1, 2)], [("a", 1, 2)]], [("a", 1.0, 4)]),
    "tie_smallest_name": ([[("b", 2, 3), ("a", 1, 3)]], [("a", 1.0, 3)]),
    "no_lines": ([[]], []),
    "beyond_32_bits": ([[("a", 1, 2147483647), ("a", 1, 1), ("b", 2, 1)]], [("a", 1.0, 2147483648)]),
    "negative_counts": ([[("a", 1, 5), ("b", 2, 3)], [("a", 1, -4)]], [("b", 2.0, 3)]),
    "all_negative": ([[("a", 1, -5), ("b", -2, -1)]], [("b", -2.0, -1)]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_most_bought(spark, name):
    invoices, expected = CASES[name]
    items, prices = build(spark, invoices)
    got = [tuple(r) for r in most_bought_product(items, prices).collect()]
    assert got == expected


def test_winner_missing_from_catalogue_gives_no_row(spark):
    items, prices = build(spark, [[("a", 1, 5), ("b", 2, 1)]])
    assert most_bought_product(items, prices.where("productname <> 'a'")).count() == 0


def test_null_names_and_quantities(spark):
    items = spark.createDataFrame(
        [(None, 100, 0), ("a", None, 0), ("a", 2, 1), ("b", 1, 1)], "productname string, quantity int, batch_id long"
    )
    totals = {r.productname: (r.total_quantity, r.lines) for r in quantity_by_product(items).collect()}
    assert totals == {"a": (2, 2), "b": (1, 1)}


def test_rank_order_and_ties(spark):
    items = spark.createDataFrame(
        [("b", 3, 0), ("a", 3, 0), ("c", 5, 0), ("d", -1, 0)], "productname string, quantity int, batch_id long"
    )
    ranked = [tuple(r) for r in rank_products(quantity_by_product(items)).collect()]
    assert ranked == [(1, "c", 5), (2, "a", 3), (3, "b", 3), (4, "d", -1)]
    assert [tuple(r) for r in top_product(quantity_by_product(items)).collect()] == [("c", 5)]


def test_rank_is_gapless_over_many_partitions(spark):
    items = spark.range(0, 5000).select(
        F.concat(F.lit("p"), (F.col("id") % 997).cast("string")).alias("productname"),
        (F.col("id") % 13).cast("int").alias("quantity"),
        F.lit(0).cast("long").alias("batch_id"),
    ).repartition(7)
    ranked = rank_products(quantity_by_product(items)).collect()
    assert [r["rank"] for r in ranked] == list(range(1, 998))
    keys = [(-r.total_quantity, r.productname) for r in ranked]
    assert keys == sorted(keys)


def test_top_k_keeps_names_missing_from_catalogue(spark):
    items = spark.createDataFrame([("x", 9, 0), ("a", 3, 0)], "productname string, quantity int, batch_id long")
    catalogue = spark.createDataFrame([("a", 1.5)], "productname string, price double")
    got = [tuple(r) for r in top_k_products(quantity_by_product(items), catalogue, 10).collect()]
    assert got == [(1, "x", 9, None), (2, "a", 3, 1.5)]


def test_reply_document(spark):
    items, prices = build(spark, [[("tea", 3.0, 2), ("jam", 4.5, 4)], [("tea", 2.5, 3)]])
    body = most_bought_to_json(most_bought_product(items, prices)).first().body
    import json

    assert json.loads(body) == {"productJSON": {"name": "tea", "price": 2.5}, "nbOfTimes": 5}


def test_previous_value_across_partitions_with_a_hot_key(spark):
    from invoicelake.operators.sequence import with_previous

    rows = [("hot", i // 7, i % 7, float(i % 3)) for i in range(3000)] + [("cold", 5, i, float(i)) for i in range(10)]
    df = spark.createDataFrame(rows, "k string, b long, s long, v double").repartition(5)
    got = {(r.k, r.b, r.s): r.prev for r in with_previous(df, "k", ["b", "s"], "v", "prev", block=3).collect()}
    expected = {}
    for k in ("hot", "cold"):
        mine = sorted((b, s, v) for kk, b, s, v in rows if kk == k)
        for i, (b, s, v) in enumerate(mine):
            expected[(k, b, s)] = mine[i - 1][2] if i else None
    assert got == expected
