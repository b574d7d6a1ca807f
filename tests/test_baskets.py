"""Basket analytics against brute-force answers on baskets built in the test."""

import itertools
import math
from collections import Counter
from invoicelake.operators.graph import product_communities

BASKETS = [
    ["a", "b", "c"], ["a", "b"], ["a", "c"], ["b", "c", "d"], ["a", "b", "c", "d"],
    ["e"], ["e", "f"], ["a", "b"], ["g", "h"], ["h", "i"], ["x"], ["A", "a"],
]


def frame(spark, baskets):
    return spark.createDataFrame(
        [(i, 0, sorted(set(b))) for i, b in enumerate(baskets)], "invoice_seq long, batch_id long, items array<string>"
    )


def brute_itemsets(baskets, min_support):
    need = math.ceil(min_support * len(baskets))
    names = sorted({n for b in baskets for n in b})
    out = {}
    for size in range(1, len(names) + 1):
        found = False
        for combo in itertools.combinations(names, size):
            freq = sum(1 for b in baskets if set(combo) <= set(b))
            if freq >= need:
                out[combo] = freq
                found = True
        if not found:
            break
    return out


def test_communities_match_union_find(spark):
    baskets = BASKETS * 3 + [["p", "q"]] * 5 + [["q", "r"]] * 5 + [["r", "s"]] * 4
    pairs = Counter()
    for b in baskets:
        for x, y in itertools.combinations(sorted(set(b)), 2):
            pairs[(x, y)] += 1
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for (x, y), c in pairs.items():
        if c >= 5:
            rx, ry = find(x), find(y)
            parent[max(rx, ry)] = min(rx, ry)
    groups = Counter(find(x) for x in parent)
    expected = sorted((x, find(x), groups[find(x)]) for x in parent)
    got = sorted(tuple(r) for r in product_communities(frame(spark, baskets), 5).collect())
    assert got == expected
