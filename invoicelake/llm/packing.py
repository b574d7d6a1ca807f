"""Packing documents into training sequences of fixed length by the sum-of-squares rule.

Each task packs its own documents.  It keeps an array with the number of
partly filled sequences at each fill level and places the next piece where the
sum of the squared counts grows least, which keeps the open sequences spread
over many levels, so that later pieces find one they complete.  A document of more
than one sequence fills whole sequences first.  When too many sequences are
open, and at the end, the emptiest are cut up to fill the fullest.  So a task
pads one sequence at most, and holds a bounded number of them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from invoicelake.llm.tokens import WORD_BPE, vocabulary_path, word_tokenizer
from invoicelake.llm.words import IS_SPACE, bound_batches, find_runs, text_bytes

SEQUENCE = 2_048
END_OF_DOCUMENT = 1
# Open sequences a task may hold before it cuts some up to fill others.
OPEN = 1_000
# Distinct words whose ids a worker remembers.
KNOWN_WORDS = 1_000_000
# Text that is looked up, and new words that are encoded, at once.
TEXT_BYTES = 1_000_000
ENCODED_WORDS = 2_000

_IS_LETTER = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))
_IS_MARK = np.isin(np.arange(256), list(b".,;:!?"))

PIECE = "doc_id long, start long, ids array<int>, doc_tokens long, sequence_id long, offset int"


@dataclass
class Piece:
    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int


@dataclass
class Packer:
    """Online packing of pieces; ``ready`` collects finished sequences."""

    size: int = SEQUENCE
    most_open: int = OPEN
    levels: np.ndarray = field(init=False)
    open: dict[int, list[list[Piece]]] = field(init=False, default_factory=dict)
    ready: list[list[Piece]] = field(init=False, default_factory=list)

    def __post_init__(self) -> None:
        self.levels = np.zeros(self.size + 1, np.int64)

    def add(self, piece: Piece) -> None:
        while len(piece.ids) >= self.size:
            self.ready.append([Piece(piece.doc_id, piece.start, piece.ids[: self.size], piece.doc_tokens)])
            piece = Piece(piece.doc_id, piece.start + self.size, piece.ids[self.size:], piece.doc_tokens)
        if len(piece.ids):
            self._place(piece)
        if self.levels.sum() > self.most_open:
            self.close(self.most_open // 2)

    def _place(self, piece: Piece) -> None:
        need = len(piece.ids)
        before, after = self.levels[: self.size - need + 1], self.levels[need:]
        # Moving a sequence from level h to h + need changes the sum of squares by this much; full ones don't count.
        growth = 2 * (after - before) + 2
        growth[-1] = 1 - 2 * before[-1]
        growth[before == 0] = np.iinfo(np.int64).max
        growth[0] = 2 * after[0] + 1
        level = int(growth.argmin())
        pieces = self._take(level) if level else []
        self._put(level + need, [*pieces, piece])

    def _take(self, level: int) -> list[Piece]:
        self.levels[level] -= 1
        return self.open[level].pop()

    def _put(self, level: int, pieces: list[Piece]) -> None:
        if level == self.size:
            self.ready.append(pieces)
        else:
            self.levels[level] += 1
            self.open.setdefault(level, []).append(pieces)

    def close(self, keep: int = 0) -> None:
        """Cut up the emptiest open sequences to fill the fullest, until ``keep`` are open or one is left."""
        while self.levels.sum() > max(keep, 1):
            used = np.flatnonzero(self.levels)
            spare = self._take(int(used[0]))
            while spare and (used := np.flatnonzero(self.levels)).size:
                level = int(used[-1])
                piece, room = spare.pop(), self.size - level
                first = Piece(piece.doc_id, piece.start, piece.ids[:room], piece.doc_tokens)
                if len(piece.ids) > room:
                    spare.append(Piece(piece.doc_id, piece.start + room, piece.ids[room:], piece.doc_tokens))
                self._put(level + len(first.ids), [*self._take(level), first])
            if spare:
                self._put(sum(len(p.ids) for p in spare), spare)
        if not keep:
            for sequences in self.open.values():
                self.ready += sequences
            self.open.clear()
            self.levels[:] = 0


def _final_marks(raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where a single punctuation mark ends a word after a letter; the tokenizer always splits there."""
    last = np.zeros(len(raw), bool)
    last[:-1] = IS_SPACE[raw[1:]]
    last[bounds[1:][bounds[1:] > 0] - 1] = True
    first = bounds[:-1][bounds[:-1] < len(raw)]
    marks = _IS_MARK[raw] & last
    marks[1:] &= _IS_LETTER[raw[:-1]]
    marks[first] = False
    return marks


class WordIds:
    """Token ids of words, encoded once each while they are remembered.

    Words are separated by white space and by a final punctuation mark, and A-Z
    and a-z count as equal, as they do for the tokenizer.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = word_tokenizer(path)
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.place = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)
        self.bounds = np.zeros(1, np.int64)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        parts = (words[i: i + ENCODED_WORDS] for i in range(0, len(words), ENCODED_WORDS))
        found = [e.ids for part in parts for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.place = np.insert(self.place, at, np.arange(len(words)) + len(self.bounds) - 1)
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32, ends[-1])])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + ends])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's start (one more entry than texts)."""
        raw, text_bounds = text_bytes(texts)
        words = find_runs(raw, text_bounds, IS_SPACE, lower=True, cuts=_final_marks(raw, text_bounds))
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        distinct, first, word = np.unique(words.hashes, return_index=True, return_inverse=True)
        new = np.flatnonzero(~np.isin(distinct, self.known, assume_unique=True))
        if len(new):
            data = raw.tobytes()
            spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist())
            self._learn(distinct[new], [data[a:b].decode() for a, b in spans])
        place = self.place[np.searchsorted(self.known, distinct)][word]
        lengths = self.bounds[place + 1] - self.bounds[place]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.bounds[place] - ends[:-1], lengths)]
        return ids, ends[words.bounds]


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """One memory of words per worker process, which later tasks find filled."""
    return WordIds(path)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], pa.Array]]:
    """Ids and texts of successive batches together, up to ``TEXT_BYTES`` or one batch."""
    ids, texts = [], []
    for batch in batches:
        ids += batch.column(0).to_pylist()
        texts.append(batch.column(1))
        if sum(t.nbytes for t in texts) > TEXT_BYTES:
            yield ids, pa.concat_arrays(texts)
            ids, texts = [], []
    if ids:
        yield ids, pa.concat_arrays(texts)


def _pack(path: str, size: int):
    def rows(sequences: list[list[Piece]], first: int) -> pa.RecordBatch:
        pieces = [(p, first + i) for i, sequence in enumerate(sequences) for p in sequence]
        offsets = [o for s in sequences for o in np.cumsum([0, *(len(p.ids) for p in s[:-1])]).tolist()]
        ids = np.concatenate([np.zeros(0, np.int32), *(p.ids for p, _ in pieces)])
        ends = np.cumsum([0, *(len(p.ids) for p, _ in pieces)])
        columns = [
            pa.array([p.doc_id for p, _ in pieces], pa.int64()),
            pa.array([p.start for p, _ in pieces], pa.int64()),
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32())),
            pa.array([p.doc_tokens for p, _ in pieces], pa.int64()),
            pa.array([s for _, s in pieces], pa.int64()),
            pa.array(offsets, pa.int32()),
        ]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer = word_ids(path), Packer(size)
        sequence_id = TaskContext.get().partitionId() << 33
        for doc_ids, texts in _joined(batches):
            ids, bounds = words.encode(texts)
            for doc_id, first, last in zip(doc_ids, bounds[:-1], bounds[1:]):
                text = np.append(ids[first:last], np.int32(END_OF_DOCUMENT))
                packer.add(Piece(doc_id, 0, text, len(text)))
            yield rows(packer.ready, sequence_id)
            sequence_id += len(packer.ready)
            packer.ready = []
        packer.close()
        yield rows(packer.ready, sequence_id)

    return run


def pack_documents(documents: DataFrame, folder: str | None = None, size: int = SEQUENCE) -> DataFrame:
    """The pieces of all documents, each at its place in a sequence of at most ``size`` tokens.

    Columns: ``doc_id``, ``start`` (tokens of the document before the piece),
    ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  Every
    document ends with the id ``END_OF_DOCUMENT``, so a null or empty text is a
    piece of one token.  Repeated rows are packed as often as they occur.
    """
    bound_batches(documents.sparkSession)
    path = vocabulary_path(WORD_BPE, folder)
    return documents.select("doc_id", "text").mapInArrow(_pack(path, size), PIECE)


@F.arrow_udf(LongType())
def _crc32(ids: pa.Array) -> pa.Array:
    values, bounds = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
    return pa.array([zlib.crc32(values[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:])], pa.int64())


def packing_summary(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """The pieces of ``pack_documents`` with their length and checksum in place of the ids."""
    return pack_documents(documents, folder).select(
        "doc_id", "start", F.size("ids").cast("long").alias("length"), _crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", F.col("offset").cast("long").alias("offset"),
    )
