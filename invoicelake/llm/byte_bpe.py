"""Byte-level BPE encoding and decoding of whole documents, long ones in overlapping chunks.

A long text becomes rows of overlapping chunks, which many tasks pre-tokenise
and encode at once, each from wherever its chunk starts.  In the overlap the
pre-tokens of two neighbours soon share a boundary.  From there on both split the
text alike, so the ids are stitched at that boundary and are those of the whole
text.  If a single pre-token covers the whole overlap, the chunks are joined and encoded
again as one.  Decoding joins the raw bytes of the ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoicelake.llm.tokens import BYTE_BPE, SPLIT_PATTERN, byte_encoding, vocabulary_path
from invoicelake.llm.words import bound_batches

CHUNK = 32_768
OVERLAP = 1_024

_SPLIT = regex.compile(SPLIT_PATTERN)
_SPACE = regex.compile(r"\s")


def pack(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return np.array(ids, "<u4").tobytes()


def unpack(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@dataclass
class Chunk:
    """Encoded text from character ``start`` on, and how many ids come before each boundary in its overlaps."""

    start: int
    ids: list[int]
    head: dict[int, int]
    tail: dict[int, int]


def encode_chunk(encode, text: str, start: int, end: int, last: bool, overlap: int) -> Chunk:
    """Encode the chunk of ``text`` that begins at ``start``; the next chunk begins at ``end``."""
    bounds = [start, *(start + m.end() for m in _SPLIT.finditer(text))]
    if not last:
        # The text goes on, so the last pre-tokens may be cut short.
        bounds = bounds[:-2]
    # White space before a boundary would be split differently if the text ended there.
    marks = [
        b for b in bounds
        if (b <= start + overlap or b >= end) and (b == start or not _SPACE.match(text, b - start - 1))
    ]
    counts, ids, at = {}, [], start
    for mark in marks:
        ids += encode(text[at - start: mark - start])
        counts[mark], at = len(ids), mark
    ids += encode(text[at - start:])
    return Chunk(start, ids, {b: n for b, n in counts.items() if b <= start + overlap},
                 {b: n for b, n in counts.items() if b >= end})


def _stitch(encoding, chunks: list[tuple[Chunk, bool]], size: int, overlap: int) -> list[int]:
    """The ids of a whole text from its encoded chunks in order."""
    done: list[int] = []
    held, joined, at = chunks[0][0], 1, 1
    while at < len(chunks):
        chunk = chunks[at][0]
        shared = min(held.tail.keys() & chunk.head.keys(), default=None)
        if shared is not None:
            done += held.ids[: held.tail[shared]]
            skipped = chunk.head[shared]
            held = Chunk(shared, chunk.ids[skipped:], {}, {b: n - skipped for b, n in chunk.tail.items() if b >= shared})
            joined, at = 1, at + 1
            continue
        # Twice as many chunks are joined each time, so the time grows with the length of an unbroken text, not its square.
        more = chunks[at: at + joined]
        parts = [encoding.decode(held.ids)[: chunk.start - held.start]]
        parts += [encoding.decode(c.ids)[:size] for c, _ in more[:-1]]
        end, last = more[-1]
        parts.append(encoding.decode(end.ids))
        held = encode_chunk(encoding.encode_ordinary, "".join(parts), held.start, end.start + size, last, overlap)
        joined, at = joined + len(more), at + len(more)
    return done + held.ids


def _encode_whole(path: str):
    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array([pack(byte_encoding(path).encode_ordinary(t or "")) for t in texts.to_pylist()], pa.binary())

    return encode


def _encode_chunks(path: str, chunk: int, overlap: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_encoding(path).encode_ordinary
        marks = pa.map_(pa.int64(), pa.int64())
        for batch in batches:
            rows, pieces, lasts, texts = (c.to_pylist() for c in batch.columns[1:])
            found = [
                encode_chunk(encode, text, piece * chunk, (piece + 1) * chunk, last, overlap)
                for piece, last, text in zip(pieces, lasts, texts)
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array([pack(c.ids) for c in found], pa.binary()),
                 pa.array([list(c.head.items()) for c in found], marks), pa.array([list(c.tail.items()) for c in found], marks)],
                names=["doc_id", "row", "piece", "last", "ids", "head", "tail"],
            )

    return run


def _stitch_rows(path: str, chunk: int, overlap: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_encoding(path)
        chunks: list[tuple[Chunk, bool]] = []
        for batch in batches:
            ids, texts = [], []
            for doc_id, _, piece, last, packed, head, tail in zip(*(c.to_pylist() for c in batch.columns)):
                chunks.append((Chunk(piece * chunk, unpack(packed), dict(head), dict(tail)), last))
                if last:
                    ids.append(doc_id)
                    texts.append(pack(_stitch(encoding, chunks, chunk, overlap)))
                    chunks = []
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(texts, pa.binary())], names=["doc_id", "ids"])

    return run


def encode_documents(documents: DataFrame, folder: str | None = None, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``doc_id, ids`` for every row: the text's ids, packed as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids.  Repeated rows and rows without an id are
    encoded like any other.
    """
    bound_batches(documents.sparkSession)
    path = vocabulary_path(BYTE_BPE, folder)
    size = F.coalesce(F.length("text"), F.lit(0))
    short = documents.where(size <= chunk + overlap).select("doc_id", _encode_whole(path)("text").alias("ids"))
    pieces = F.ceil((size - overlap) / F.lit(chunk)).cast("int")
    long = (
        documents.where(size > chunk + overlap)
        .select("doc_id", "text", F.monotonically_increasing_id().alias("row"), pieces.alias("pieces"))
        .select("doc_id", "row", "text", "pieces", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"))
        .select("doc_id", "row", "piece", (F.col("piece") == F.col("pieces") - 1).alias("last"),
                F.substring("text", F.col("piece") * chunk + 1, F.lit(chunk + overlap)).alias("text"))
        .repartition("row", "piece")
        .mapInArrow(
            _encode_chunks(path, chunk, overlap),
            "doc_id long, row long, piece int, last boolean, ids binary, head map<long,long>, tail map<long,long>",
        )
        .repartition("row")
        .sortWithinPartitions("row", "piece")
        .mapInArrow(_stitch_rows(path, chunk, overlap), "doc_id long, ids binary")
    )
    return short.unionByName(long)


def decode_ids(ids: F.Column, folder: str | None = None) -> F.Column:
    """The raw bytes that packed ids stand for."""
    path = vocabulary_path(BYTE_BPE, folder)

    @F.arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        return pa.array([byte_encoding(path).decode_bytes(unpack(p)) for p in packed.to_pylist()], pa.binary())

    return decode(ids)


def encoding_digests(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: each text's ids, and the bytes that they decode to."""
    return encode_documents(documents, folder).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode_ids(F.col("ids"), folder), 256).alias("decoded_sha256"),
    )
