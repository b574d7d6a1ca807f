"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from invoicelake.llm.near_duplicates import link_sets, near_duplicates


def expected(rows, words, percent):
    sets = []
    for _, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        count = len(found) - words + 1
        sets.append({tuple(found[i: i + words]) for i in range(count)} if count > 0 else {tuple(found)} if found else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    lowest = [min(rows[j][0] for j in range(len(rows)) if group[j] == group[i]) for i in range(len(rows))]
    return {(d, len(s), low, d == low) for (d, _), s, low in zip(rows, sets, lowest)}


@pytest.mark.parametrize(("words", "percent"), [(3, 85), (5, 80)])
def test_groups_equal_those_of_all_pairs(documents, odd_texts, words, percent):
    draw = random.Random(5)
    texts = list(odd_texts)
    for _ in range(12):
        base = [str(draw.randrange(500)) for _ in range(draw.choice([4, 40, 120]))]
        for changes in range(8):
            copy = list(base)
            for _ in range(changes):
                copy[draw.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    texts += texts[:20]
    rows = list(enumerate(texts))
    found = near_duplicates(documents([(i, t, "en") for i, t in rows], extra=["class", "nodes", "component"]), words, percent)
    assert {tuple(r) for r in found.collect()} == expected(rows, words, percent)


def test_a_group_larger_than_a_node_stays_whole(documents, monkeypatch):
    monkeypatch.setattr("invoicelake.llm.near_duplicates.NODE_SETS", 20)
    base = [f"w{i}" for i in range(200)]
    texts = [" ".join([*base[:i], "other", *base[i + 1:]]) for i in range(150)]
    found = near_duplicates(documents(texts)).collect()
    assert {r.component_id for r in found} == {0}


@pytest.mark.parametrize("pivots", [8, 1])
def test_copies_of_one_original_are_found_in_large_nodes(documents, monkeypatch, pivots):
    monkeypatch.setattr("invoicelake.llm.near_duplicates.NODE_SETS", 20)
    monkeypatch.setattr("invoicelake.llm.near_duplicates.PIVOTS", pivots)
    draw = random.Random(8)
    rows = []
    # Each copy is about 0.85 similar to its original and less than 0.8 to other copies.
    for name in "ab":
        base = [f"{name if i < 60 else 'both'}{i}" for i in range(200)]
        rows.append(" ".join(base))
        for copy in range(300):
            changed = list(base)
            for at in draw.sample(range(0, 200, 5), 3):
                changed[at + 2] = f"new{copy}"
            rows.append(" ".join(changed))
    rows = list(enumerate(rows))
    found = near_duplicates(documents([(i, t, "en") for i, t in rows]), 5, 85)
    assert {tuple(r) for r in found.collect()} == expected(rows, 5, 85)


def test_no_documents(documents):
    assert near_duplicates(documents([])).collect() == []


def test_rows_without_an_id_join_a_group_but_are_not_kept(documents):
    text = "one two three four five six seven"
    found = near_duplicates(documents([(None, text, "en"), (4, text, "en"), (4, text, "en"), (None, "alone here", "en")]))
    assert sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in found.collect()) == [
        (-1, -1, True), (-1, 4, False), (4, 4, True), (4, 4, True)]


def test_sets_of_a_known_group_are_not_compared(monkeypatch):
    sets = [np.arange(10, dtype=np.uint64), np.arange(100, 110, dtype=np.uint64), np.arange(1, 10, dtype=np.uint64)]
    assert link_sets(sets, 85, ["a", "a", "b"]) == [0, 0, 0]
    assert link_sets(sets, 85) == [0, 1, 0]
