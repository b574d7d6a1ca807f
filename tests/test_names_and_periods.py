"""Misspelt names and winners of periods against comparisons of everything with everything."""

import datetime
import random

import pytest

from invoicelake.operators.catalogue import misspelt_names
from invoicelake.operators.periods import most_bought_by_period

ITEMS = "id string, productname string, quantity int, batch_id long"


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_suggestions_equal_those_of_all_pairs(spark):
    draw = random.Random(2)
    listed = ["", "a", "ab", "é😀x", "tea", "Tea pot", "x" * 300] + ["".join(draw.choice("abé") for _ in range(draw.randrange(1, 9))) for _ in range(40)]
    listed = list(dict.fromkeys(listed))
    bought = [None, "tea", "Teapot", "tae pto", "x" * 299 + "y", "x" * 303, "b", "é😀x"]
    for name in listed[:30]:
        changed = list(name)
        for _ in range(draw.randrange(4)):
            at = draw.randrange(len(changed) + 1)
            changed[at: at + draw.randrange(2)] = draw.choice(["", "b", "é"])
        bought += ["".join(changed)] * draw.randrange(1, 3)
    items = spark.createDataFrame([(str(i), n, 1, 0) for i, n in enumerate(bought)], ITEMS)
    catalogue = spark.createDataFrame([(n, 1.0) for n in listed], "productname string, price double")
    found = sorted(tuple(r) for r in misspelt_names(items, catalogue).collect())
    unknown = {n for n in bought if n is not None and n not in listed}
    assert found == sorted((b, c, edits(b, c), bought.count(b)) for b in unknown for c in listed if edits(b, c) <= 2)


@pytest.mark.parametrize("count", [0, 1, 300])
def test_winners_equal_those_of_sums_per_period(spark, count):
    draw = random.Random(3)
    rows = [
        (str(i), draw.choice(["b", "a", "é", "only bought", None]), draw.choice([None, -5, 0, 1, 2, 2**31 - 1] if i % 9 == 0 else [-1, 0, 1, 1]), 24 * draw.choice([3, 4, 5, 9, 10]) + i % 24)
        for i in range(count)
    ]
    prices = {"b": 1.0, "a": None, "é": 3.0}
    catalogue = spark.createDataFrame(list(prices.items()), "productname string, price double")
    found = sorted(tuple(r) for r in most_bought_by_period(spark.createDataFrame(rows, ITEMS).repartition(3), catalogue).collect())
    rows = [r for r in rows if r[1] is not None]
    days, expected = [r[3] // 24 for r in rows], []
    for first in range(min(days, default=0), max(days, default=-1) + 1):
        for last in range(first, max(days) + 1):
            totals = {}
            for _, name, quantity, batch in rows:
                if first <= batch // 24 <= last:
                    totals[name] = totals.get(name, 0) + (quantity or 0)
            if totals:
                name = min(totals, key=lambda n: (-totals[n], n))
                if name in prices:
                    start = datetime.date(2026, 1, 1)
                    expected.append((start + datetime.timedelta(first), start + datetime.timedelta(last), name, prices[name], totals[name]))
    assert found == sorted(expected)
