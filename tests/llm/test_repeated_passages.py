"""Removed passages against a look-up of every string of every text."""

import random

import numpy as np
import pytest

from invoicelake.llm import repeated_passages
from invoicelake.llm.repeated_passages import COVER, PERIOD, remove_repeated_passages


def expected(rows, length):
    first = {}
    texts = [(i, (t or "").encode()) for i, t in rows]
    for doc_id, text in texts:
        for at in range(len(text) - length + 1) if doc_id is not None else ():
            string = text[at: at + length]
            first[string] = min(first.get(string, doc_id), doc_id)
    out = []
    for doc_id, text in texts:
        gone = [False] * len(text)
        for at in range(len(text) - length + 1) if doc_id is not None else ():
            if first[text[at: at + length]] < doc_id:
                gone[at: at + length] = [True] * length
        edges = [i for i, (a, b) in enumerate(zip([False, *gone], [*gone, False])) if a != b]
        out.append((doc_id, len(text), tuple(edges), bytes(c for c, g in zip(text, gone) if not g)))
    return sorted(out, key=repr)


def found(frame, length):
    rows = remove_repeated_passages(frame, length).collect()
    return sorted(((r.doc_id, r.n_bytes, tuple(x for s in r.removed for x in s), bytes(r.remaining)) for r in rows), key=repr)


def test_the_cover_has_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize(("length", "bucket"), [(50, 1_000_000), (50, 300), (21, 1000)])
def test_passages_equal_those_of_all_strings(documents, odd_texts, monkeypatch, length, bucket):
    monkeypatch.setattr("invoicelake.llm.repeated_passages.BUCKET", bucket)
    draw = random.Random(9)
    passages = ["".join(draw.choice("abcé 😀") for _ in range(size)) for size in (20, 40, 49, 50, 51, 60, 130)]
    texts = [(t or "")[:300] or t for t in odd_texts]
    for i in range(60):
        parts = [draw.choice(passages) if draw.random() < 0.6 else "".join(draw.choice("xyz") for _ in range(draw.randrange(40)))]
        parts += [draw.choice(passages)[draw.randrange(15):] for _ in range(draw.randrange(4))]
        texts.append(str(i).join(parts))
    texts += texts[15:25] + ["a" * 200, "a" * 120]
    rows = [(i, t) for i, t in enumerate(texts)]
    draw.shuffle(rows)
    rows += [(None, texts[20]), (3, texts[30]), (3, texts[30]), (40, texts[41])]
    frame = documents([(i, t, "en") for i, t in rows], extra=["marks", "name", "first"])
    assert found(frame, length) == expected(rows, length)


def test_pieces_of_a_long_text_hold_every_passage(monkeypatch):
    draw = random.Random(10)
    text = bytes(draw.choice(b"abcdef") for _ in range(5000))
    marks = [repeated_passages.Strings(np.frombuffer(text, np.uint8)).hashes(np.array(at), 50).tobytes() for at in ([10, 990, 2040], [4950])]
    whole = repeated_passages._covered(text, marks, 50)
    assert whole == [[10, 60], [990, 1040], [2040, 2090], [4950, 5000]]
    monkeypatch.setattr(repeated_passages, "PIECE", 64)
    assert repeated_passages._covered(text, marks, 50) == whole
    strings = [h.tobytes() for h in repeated_passages._cover_hashes(text, None, 50)]
    suffixes = np.concatenate(list(repeated_passages._suffix_hashes(text, strings, 50)))
    assert len(set(suffixes.tolist())) == 4951


def test_rounds_read_the_suspects_without_shuffling_them(documents, monkeypatch):
    plans, marks = [], repeated_passages._marks

    def seen(texts, *rest):
        plans.append(texts._jdf.queryExecution().executedPlan().toString())
        return marks(texts, *rest)

    monkeypatch.setattr(repeated_passages, "_marks", seen)
    passage = "a passage made up for this test, which two of the documents share"
    frame = documents([f"{passage} 1", f"2 {passage}", "x" * 70])
    assert found(frame, 50) == expected([(r.doc_id, r.text) for r in frame.collect()], 50)
    assert len(plans) == 2 and "Exchange" not in plans[1]


def test_no_documents(documents):
    assert found(documents([]), 50) == []
