"""The stages in order, each on what the one before has written."""

import random

import pytest

import corpus_pipeline


def run_stages(spark, docs, folder):
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, "").write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        results.append(docs)
    return results


def test_decisions_take_effect(spark, documents, odd_texts, tmp_path):
    draw = random.Random(6)
    prose = [" ".join(draw.choice(["anber", "coden", "elfor", "gihal", "denan", "forel"]) + draw.choice("aeiou") for _ in range(60)) for _ in range(40)]
    # A made-up password at the end of one text, and a copy of another with one word more.
    texts = [*prose, prose[0] + " more", "other " + prose[1] + " password=abcdefghij", *odd_texts]
    rows = [*enumerate(texts), (None, None)]
    docs = documents([(i, t, "en") for i, t in rows])
    good, single, masked, packed = run_stages(spark, docs, tmp_path)
    assert good.columns == single.columns == masked.columns == docs.columns
    assert {r.doc_id for r in good.collect()} == set(range(42))
    assert {r.doc_id for r in single.collect()} == set(range(40))
    assert {r.doc_id for r in packed.collect()} == set(range(40))


def test_one_row_of_each_group_stays_whatever_its_id(spark, documents):
    a, b, c = ("one two three four five six", "red green blue white black grey", "north east south west up down")
    rows = [(1, a, "en"), (1, a, "en"), (None, b, "en"), (None, b, "en"), (2, a, "en"), (2, c, "en")]
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(rows), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, b), (1, a), (2, c)]


def test_secrets_are_masked_in_kept_documents(spark, documents, tmp_path):
    draw = random.Random(7)
    texts = [" ".join(draw.choice(["anber", "coden", "elfor", "gihal"]) + draw.choice("aeiou") for _ in range(60)) for _ in range(30)]
    texts[3] += " password=abcdefghij"  # made up
    masked = run_stages(spark, documents(texts), tmp_path)[2]
    assert [r.text for r in masked.where("doc_id = 3").collect()] == [texts[3].replace("password=abcdefghij", "[secret]")]


@pytest.mark.parametrize("rows", [[], [None, None]])
def test_nothing_to_keep(spark, documents, tmp_path, rows):
    assert [r.count() for r in run_stages(spark, documents(rows), tmp_path)] == [0, 0, 0, 0]
