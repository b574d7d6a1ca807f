"""Passages that earlier documents hold already, found by sorting suffixes in buckets.

A suffix array of the whole corpus would show every repeated passage as
neighbours, but takes many times the corpus in memory.  Here suffixes are dealt
into buckets of bounded size and each bucket is sorted alone.

Most suffixes are kept out of the buckets by a difference cover: positions of a
document whose remainders by ``PERIOD`` differ from one another in every possible
way.  Wherever two documents share a passage, some position in it belongs to the
cover in both of them.  So the short strings at the cover's positions are ranked
first, as shared by several documents or not, and only suffixes that start
shortly before a shared one go on to the buckets.

Strings are compared by 64-bit hashes, together with the bucket they fall into.
Suffixes needn't be ordered beyond the length of a passage, so a hash of that
length is all that settles a tie.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoicelake.llm.words import bound_batches, mix
from invoicelake.operators.joins import join_small
from invoicelake.session import new_run_dir, releasing_shuffles, stored

# Differences of these remainders give every number below PERIOD.
PERIOD, COVER = 21, (0, 1, 4, 14, 16)
# Suffixes that are sorted at once.
BUCKET = 1_000_000
# The buckets are filled in so many rounds, of which only one takes up disk at a time.
ROUNDS = 4
# Longer texts are read in pieces of this many bytes, which overlap by a passage.
PIECE = 1 << 20

_RANDOM = np.random.default_rng(11)
_BYTES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
# Grown as needed and kept by each Python worker.
_powers: dict[int, np.ndarray] = {}
_cover_places = np.zeros(0, np.int64)

_DEALT = "bucket long, known boolean, hashes binary, ids binary"
_MARKS = "doc_id long, hashes binary"


def _power(base: int, size: int) -> np.ndarray:
    """The first powers of ``base``, at least ``size`` of them."""
    if len(_powers.get(base, ())) < size:
        powers = np.full(max(size, 1 << 14), np.uint64(base))
        powers[0] = 1
        _powers[base] = np.multiply.accumulate(powers)
    return _powers[base]


class Strings:
    """Hashes of strings of any length in a run of bytes."""

    def __init__(self, raw: np.ndarray):
        self.size = len(raw)
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_BYTES[raw] * _power(_BASE, len(raw))[: len(raw)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """A 64-bit hash of the ``length`` bytes from each of ``starts``."""
        return mix((self.sums[starts + length] - self.sums[starts]) * _power(_INVERSE, self.size)[starts])

    def cover(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The cover's positions, and the hashes of the strings there that passages of ``length`` hold."""
        if len(_cover_places) * PERIOD < self.size * len(COVER):
            _extend_cover(self.size)
        short = length - PERIOD + 1
        at = _cover_places[: np.searchsorted(_cover_places, self.size - short, "right")]
        return at, self.hashes(at, short)


def _extend_cover(size: int) -> None:
    global _cover_places
    _cover_places = (np.arange(0, 2 * size + PERIOD, PERIOD)[:, None] + np.array(COVER)).ravel()


def _pieces(text: bytes, length: int) -> Iterator[tuple[int, Strings]]:
    """``start, strings`` of the text's pieces; every passage of ``length`` lies whole in one of them."""
    raw = np.frombuffer(text, np.uint8)
    for start in range(0, max(1, len(raw) - length + 1), PIECE):
        yield start, Strings(raw[start: start + PIECE + length - 1])


def _among(hashes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` are in ``wanted``, which is sorted and not empty."""
    return wanted[np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)] == hashes


def _joined(marks: list[bytes]) -> np.ndarray:
    return np.sort(np.frombuffer(b"".join(marks), np.uint64))


def _cover_hashes(text: bytes, _: list[bytes] | None, length: int) -> Iterator[np.ndarray]:
    for _, strings in _pieces(text, length):
        yield strings.cover(length)[1]


def _suffix_hashes(text: bytes, shared: list[bytes], length: int) -> Iterator[np.ndarray]:
    """The hashes of all passages that hold a shared string of the cover."""
    wanted = _joined(shared)
    for _, strings in _pieces(text, length):
        at, hashes = strings.cover(length)
        at = at[_among(hashes, wanted)]
        size = max(0, strings.size - length + 1)
        near = np.bincount(np.maximum(at - PERIOD + 1, 0), minlength=strings.size + 1)
        near[at + 1] -= 1
        yield strings.hashes(np.flatnonzero(np.cumsum(near[:size])), length)


def _repeated(hashes: np.ndarray, ids: np.ndarray, later: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which entries share their hash with another document (only with a smaller id, if ``later``).

    Also each hash once, with the smallest id that has it, in the order of ids.
    """
    order = np.argsort(hashes)
    sorted_hashes, sorted_ids = hashes[order], ids[order]
    first = np.ones(len(order), bool)
    first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return order, hashes, ids
    lowest, sizes = np.minimum.reduceat(sorted_ids, starts), np.diff(starts, append=len(order))
    other = sorted_ids > np.repeat(lowest, sizes)
    if not later:
        other = np.repeat(np.logical_or.reduceat(other, starts), sizes)
    by_id = np.argsort(lowest, kind="stable")
    return order[other], sorted_hashes[starts][by_id], lowest[by_id]


def _parts(bucket: np.ndarray, known: bool, hashes: np.ndarray, ids: np.ndarray) -> Iterator[dict]:
    """The entries as one row for each bucket, in unchanged order."""
    order = np.argsort(bucket, kind="stable")
    bucket, hashes, ids = bucket[order], hashes[order], ids[order]
    cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(bucket)]
    for a, b in zip(cuts[:-1], cuts[1:]):
        if a < b:
            yield {"bucket": int(bucket[a]), "known": known, "hashes": hashes[a:b].tobytes(), "ids": ids[a:b].tobytes()}


def _rows(parts: Iterator[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(list(parts), _schema(_DEALT))


def _deal(find: Callable, length: int, buckets: int, rounds: int, turn: int, later: bool):
    """Deal the hashes that ``find`` takes from each document into buckets.

    What a task can tell from its own documents is marked as known, and only one
    entry of each hash goes on, so a passage found everywhere doesn't fill its bucket.
    """
    def entries(held: list[np.ndarray], owners: list[int]) -> pa.RecordBatch:
        hashes = np.concatenate([np.zeros(0, np.uint64), *held])
        ids = np.repeat(np.array(owners, np.int64), [len(h) for h in held])
        known, first, lowest = _repeated(hashes, ids, later)
        known = np.sort(known)
        told, asked = (hashes[known], ids[known], True), (first, lowest, False)
        return _rows(
            part for h, i, is_known in (told, asked)
            for part in _parts((h >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), is_known, h, i)
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, owners, size = [], [], 0
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            for doc_id, text, marks in zip(batch.column(0).to_pylist(), texts, batch.column(2).to_pylist()):
                for hashes in find(text.as_py(), marks, length):
                    own = hashes[hashes % np.uint64(rounds) == turn] if rounds > 1 else hashes
                    held.append(own)
                    owners.append(doc_id)
                    size += len(own)
                    if size >= BUCKET:
                        yield entries(held, owners)
                        held, owners, size = [], [], 0
        if size:
            yield entries(held, owners)

    return run


def _schema(columns: str) -> pa.Schema:
    types = {"long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
    return pa.schema([(name, types[kind]) for name, kind in (c.split() for c in columns.split(", "))])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """``bucket, known, hashes, ids`` of each bucket, one at a time, from rows in the order of buckets."""
    bucket, held = None, []

    def joined() -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
        known, hashes, ids = zip(*held)
        return (bucket, np.repeat(np.array(known), [len(i) for i in ids]), np.concatenate(hashes), np.concatenate(ids))

    for batch in batches:
        for at, known, hashes, ids in zip(*(batch.column(c).to_pylist() for c in ("bucket", "known", "hashes", "ids"))):
            if at != bucket and held:
                yield joined()
                held = []
            bucket = at
            held.append((known, np.frombuffer(hashes, np.uint64), np.frombuffer(ids, np.int64)))
    if held:
        yield joined()


def _sort_buckets(buckets: int, later: bool):
    """What each bucket shows to be repeated, dealt by document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, known, hashes, ids in _groups(batches):
            asked = np.flatnonzero(~known)
            found = np.concatenate([np.flatnonzero(known), asked[_repeated(hashes[asked], ids[asked], later)[0]]])
            found = found[np.argsort(ids[found], kind="stable")]
            owner = mix(ids[found].view(np.uint64)) % np.uint64(buckets)
            yield _rows(_parts(owner, True, hashes[found], ids[found]))

    return run


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, _, hashes, ids in _groups(batches):
        order = np.lexsort((hashes, ids))
        hashes, ids = hashes[order], ids[order]
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(ids)) + 1, [len(ids)]])
        rows = [{"doc_id": int(ids[a]), "hashes": np.unique(hashes[a:b]).tobytes()} for a, b in zip(cuts[:-1], cuts[1:])]
        yield pa.RecordBatch.from_pylist(rows, _schema(_MARKS))


def _marks(texts: DataFrame, find: Callable, length: int, entries: float, rounds: int, later: bool, folder: str) -> DataFrame:
    """``doc_id, marks``: the hashes of the document's strings that other documents have, too."""
    buckets = max(1, round(entries / rounds / BUCKET))
    spark = texts.sparkSession

    def in_buckets(rows: DataFrame) -> DataFrame:
        return rows.repartition("bucket").sortWithinPartitions("bucket")

    for turn in range(rounds):
        dealt = texts.select("doc_id", "text", "marks").mapInArrow(_deal(find, length, buckets, rounds, turn, later), _DEALT)
        found = in_buckets(in_buckets(dealt).mapInArrow(_sort_buckets(buckets, later), _DEALT)).mapInArrow(_by_document, _MARKS)
        with releasing_shuffles(spark):
            found.write.parquet(f"{folder}/round={turn}")
    marks = spark.read.schema(_MARKS).parquet(folder)
    return marks.groupBy("doc_id").agg(F.collect_list("hashes").alias("marks"))


def _covered(text: bytes, marks: list[bytes], length: int) -> list[tuple[int, int]]:
    """The runs of bytes that lie in marked passages."""
    wanted, edges = _joined(marks), np.zeros(len(text) + 1, np.int64)
    for start, strings in _pieces(text, length):
        at = np.flatnonzero(_among(strings.hashes(np.arange(max(0, strings.size - length + 1)), length), wanted)) + start
        edges[at] += 1
        edges[at + length] -= 1
    inside = np.concatenate([[False], np.cumsum(edges[:-1]) > 0, [False]])
    return np.flatnonzero(np.diff(inside)).reshape(-1, 2).tolist()


def remove_repeated_passages(documents: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id, n_bytes, removed, remaining`` for every row of ``documents``.

    A byte is removed when it lies in a string of ``length`` bytes (at least
    ``PERIOD``) that also starts in a document with a smaller id.  Passages are
    judged on the texts as given, as UTF-8, and never reach across documents.
    ``removed`` holds the runs of removed bytes (start and end, end exclusive) and
    ``remaining`` the other bytes, which need not be valid UTF-8.

    Null and empty texts are empty.  Rows without an id are left whole and remove
    nothing elsewhere, since no id is smaller or larger.  Rows with equal ids don't
    affect each other either.
    """
    spark = documents.sparkSession
    bound_batches(spark)
    folder = new_run_dir(spark, "passages")
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # A text that a smaller id has word for word goes as a whole and can't tell anything new about others.
    name = F.array(F.xxhash64("text"), F.xxhash64("text", F.lit(1)))
    known = texts.where((F.octet_length("text") >= length) & F.col("doc_id").isNotNull())
    copied = known.groupBy(name.alias("name")).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    texts = join_small(texts.withColumn("name", name), copied.select("name", "first"), "name", "left").drop("name")
    is_copy = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
    fresh = texts.where(~is_copy & (F.octet_length("text") >= length) & F.col("doc_id").isNotNull()).select("doc_id", "text")
    size = fresh.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0

    unmarked = fresh.withColumn("marks", F.lit(None).cast("array<binary>"))
    shared = _marks(unmarked, _cover_hashes, length, size * len(COVER) / PERIOD, 1, False, f"{folder}/cover")
    # Every round reads the suspects, so their texts are brought to their marks only once.
    with stored(fresh.join(shared, "doc_id")) as suspects:
        repeated = _marks(suspects, _suffix_hashes, length, size, ROUNDS, True, f"{folder}/suffixes")

    @F.arrow_udf("struct<removed: array<struct<start: long, end: long>>, rest: binary>")
    def cut(column: pa.Array, copies: pa.Array, marks: pa.Array) -> pa.Array:
        rows = []
        for text, is_whole, marked in zip(column.cast(pa.binary()), copies.to_pylist(), marks.to_pylist()):
            text, found = (text.as_py(), []) if is_whole or marked else (b"", [])
            if is_whole:
                found = [(0, len(text))]
            elif marked:
                found = _covered(text, marked, length)
            edges = [0, *(at for run in found for at in run), len(text)]
            rest = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])) if found else None
            rows.append({"removed": [{"start": a, "end": b} for a, b in found], "rest": rest})
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.array(rows, pa.struct([("removed", spans), ("rest", pa.binary())]))

    whole = is_copy & (F.octet_length("text") >= length)
    judged = texts.join(repeated, "doc_id", "left").withColumn("cut", cut("text", whole, "marks"))
    return judged.select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "cut.removed",
        F.coalesce("cut.rest", F.col("text").cast("binary")).alias("remaining"),
    )
