"""Whitening and hard negatives against plain computations over all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from invoicelake.llm.hard_negatives import _Chunk, hard_negatives, spanning_tree
from invoicelake.llm.vectors import integer_vectors
from invoicelake.llm.whitening import whiten


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>, x string, component string").repartition(3)


def integers(spark, rows, scale, offset=0):
    return integer_vectors(table(spark, [(i, label, v, "other", "column") for i, label, v in rows]), "embedding", scale, offset)


def test_whitened_vectors_equal_those_of_the_full_covariance(spark):
    draw = np.random.default_rng(3)
    mixed = draw.normal(size=(200, 5)) @ (draw.normal(size=(5, 5)) * [1, 3, 9, 27, 0.5])
    rows = [(i, 0, [float(c) for c in v] + [4.0]) for i, v in enumerate(np.float32(mixed))]
    rows += [(900 + i, 1, v) for i, (_, _, v) in enumerate(rows[:30])]
    odd = [(800, 0, None), (801, 0, [1.0] * 5 + [None]), (802, 0, [float("nan")] * 6), (803, 0, [float("inf")] * 6), (804, 0, [1.0])]
    found = whiten(integers(spark, rows + odd, 64, 1_000_000), 16).collect()

    x = {i: [int(np.floor(64 * float(np.float32(c)))) + 1_000_000 for c in v] for i, _, v in rows}
    fit = np.array(sorted({tuple(v) for v in x.values()}), dtype=object)
    n, sums = len(fit), fit.sum(axis=0)
    centred = np.array(n * fit - sums, float) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    # The sixth dimension never changes, so five components have a variance.
    assert {(r.vec_id, r.component) for r in found} == {(i, c) for i in x for c in range(1, 6)}
    for r in found:
        apart = n * np.array(x[r.vec_id], dtype=object) - sums
        value, axis = values[-r.component], axes[:, -r.component]
        assert (r.n, r.deviation) == (n, sum(int(a) ** 2 for a in apart))
        assert abs(r.whitened) == pytest.approx(abs(np.array(apart, float) / n @ axis) / np.sqrt(value), abs=1e-7)
        assert r.explained == pytest.approx(value / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9


def test_nearly_dependent_dimensions_keep_their_digits(spark):
    draw = np.random.default_rng(4)
    base = draw.integers(-2**20, 2**20, 300)
    rows = [(i, 0, [float(b), float(b + draw.integers(-1, 2)), float(draw.integers(-1, 2))]) for i, b in enumerate(base)]
    found = whiten(integers(spark, rows, 1)).collect()
    assert {r.component for r in found} == {1, 2, 3}
    assert max(r.identity_error for r in found) < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, 0, [1.0, 2.0])], [(1, 0, [1.0, 2.0]), (2, 0, [1.0, 2.0])], [(1, 0, [])]])
def test_fewer_than_two_different_vectors_have_no_components(spark, rows):
    assert whiten(integers(spark, rows, 64)).collect() == []


def mined(rows, positives=5, negatives=3):
    """All hard negatives, by scoring every pair; a row is an anchor when its id is even."""
    def best(anchor, found, most):
        return sorted(((-sum(a * b for a, b in zip(anchor[2], r[2])), r[0]) for r in found))[:most]

    out = set()
    for a in rows:
        if a[0] % 2:
            continue
        for score, positive in best(a, [r for r in rows if r[1] == a[1] and r[0] != a[0]], positives):
            others = [r for r in rows if r[1] != a[1]]
            others = [r for r in others if -50 * score <= 100 * sum(x * y for x, y in zip(a[2], r[2])) <= -95 * score]
            for rank, (found, negative) in enumerate(best(a, others, negatives), 1):
                out.add((a[0], positive, rank, negative, -score, -found))
    return out


@pytest.mark.parametrize("chunk", [65_536, 60])
def test_hard_negatives_equal_those_of_all_pairs(spark, monkeypatch, chunk):
    monkeypatch.setattr("invoicelake.llm.hard_negatives.CHUNK_ROWS", chunk)
    monkeypatch.setattr("invoicelake.llm.hard_negatives.BLOCK", 20)
    draw = np.random.default_rng(6)
    # Three groups of near vectors, one vector that a third of the rows share, and ties.
    centres = draw.normal(size=(3, 6)) * 3
    rows = [(i, int(draw.integers(3)), [float(c) for c in np.round(centres[i % 3] + draw.normal(size=6) * 0.4, 1)]) for i in range(160)]
    rows += [(200 + i, i % 2, [1.0, 2.0, 0.0, 0.0, 1.0, 1.0]) for i in range(80)]
    odd = [(300, None, [1.0] * 6), (302, 1, None), (None, 1, [1.0] * 6), (304, 1, [1.0]), rows[0], rows[7]]
    found = hard_negatives(integers(spark, rows + odd, 256), F.col("vec_id") % 2 == 0).collect()
    plain = [(i, label, [int(np.floor(256 * float(np.float32(c)))) for c in v]) for i, label, v in rows]
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == mined(plain)


def test_rows_outside_the_bounds_are_not_scored():
    draw = np.random.default_rng(7)
    near = draw.integers(-3, 4, (30, 8)) + 500
    order = spanning_tree(near.astype(float))
    assert sorted(at for at, _ in order) == list(range(30)) and order[0] == (0, -1)
    place = {at: i for i, (at, _) in enumerate(order)}
    assert all(above < 0 or place[above] < place[at] for at, above in order)
    rows = draw.integers(-500, 500, (400, 8))
    chunk = _Chunk(np.arange(400), np.zeros(400), rows)
    anchors = near[[at for at, _ in order]].astype(float)
    parents = np.array([place.get(above, -1) for _, above in order])
    for at, found, scores in chunk.walk(anchors, parents, lambda at, low, high: (high >= 500_000) & (low <= 900_000)):
        exact = rows @ anchors[at]
        inside = np.flatnonzero((exact >= 500_000) & (exact <= 900_000))
        assert set(inside) <= set(found) and (scores == exact[found]).all()
        assert parents[at] < 0 or len(found) < 200


@pytest.mark.parametrize("rows", [[], [(2, 0, [1.0, 2.0])], [(2, 0, [1.0, 2.0]), (4, 0, [1.0, 2.0])], [(1, 0, [])]])
def test_no_rows_of_another_label_give_no_negatives(spark, rows):
    assert hard_negatives(integers(spark, rows, 256), F.col("vec_id") % 2 == 0).collect() == []
