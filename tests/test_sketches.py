"""Approximate reports stay inside their error bounds on the dirty tables."""

import math

from pyspark.sql import functions as F

from invoicelake.functions.calendar import batch_day
from invoicelake.operators import sketches
from invoicelake.sources import tables


def test_distinct_products_within_five_percent(spark, odd_dir):
    items = tables.invoice_item(spark, odd_dir)
    exact = items.select("productname").where("productname IS NOT NULL").distinct().count()
    est = sketches.approx_distinct_products(items).first()[0]
    assert abs(est - exact) <= 0.05 * exact
    per_day = {r.day: r.distinct_products for r in sketches.approx_distinct_products_per_day(items).collect()}
    exact_day = {r.day: r.n for r in items.groupBy(batch_day(F.col("batch_id")).alias("day"))
                 .agg(F.countDistinct("productname").alias("n")).collect()}
    assert per_day.keys() == exact_day.keys()
    assert all(abs(per_day[d] - n) <= max(1, 0.05 * n) for d, n in exact_day.items())


def test_quantiles_within_rank_tolerance(spark, odd_dir):
    items = tables.invoice_item(spark, odd_dir)
    got = {r.productname: r for r in sketches.approx_quantity_quantiles(items).collect()}
    known = items.where("productname IS NOT NULL AND quantity IS NOT NULL")
    per = known.groupBy("productname").agg(F.sort_array(F.collect_list("quantity")).alias("q")).collect()
    assert len(per) == len(got)
    for r in per:
        q, n = r.q, len(r.q)
        row = got[r.productname]
        assert row.rows == n
        for value, p in ((row.p50, 0.5), (row.p90, 0.9)):
            target = math.ceil(p * n)
            lo, hi = max(1, math.floor(target - 0.01 * n)), min(n, math.ceil(target + 0.01 * n))
            assert value in q[lo - 1:hi]


def test_heavy_hitters_bounds(spark, odd_dir):
    items = tables.invoice_item(spark, odd_dir).where("productname IS NOT NULL")
    n = items.count()
    counts = {r.productname: r[1] for r in items.groupBy("productname").count().collect()}
    got = {r.productname: r.est_lines for r in sketches.approx_heavy_hitters(items).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= got.keys()
    assert all(counts[k] >= 0.008 * n and abs(v - counts[k]) <= 0.001 * n for k, v in got.items())
