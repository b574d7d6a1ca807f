"""Words and runs of text as hash arrays, computed on whole Arrow batches with numpy.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09-0x0D.
Every separator is a single byte, so words are found on the UTF-8 bytes without
decoding them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"): ord("Z") + 1] += 32

_RANDOM = np.random.default_rng(20_240_607)
_BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C13)
_STEP = np.uint64(0xD6E8FEB86659FD93)

# Rows sent to a Python worker at once; long texts make larger batches.
BATCH_ROWS = 64


def bound_batches(spark: SparkSession) -> None:
    """Keep Arrow batches small enough that a batch of very long texts fits a Python worker."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text starts (one more entry than texts)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0]: bounds[-1]] if data else np.zeros(0, np.uint8)
    return raw, bounds - bounds[0]


def hash_runs(raw: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each of the non-empty runs of bytes that follow one another in ``raw``."""
    if len(lengths) == 0:
        return np.zeros(0, np.uint64)
    first = np.concatenate([[0], np.cumsum(lengths[:-1])])
    powers = np.full(int(lengths.max()), _BASE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    place = np.arange(len(raw)) - np.repeat(first, lengths)
    return mix(np.add.reduceat(_BYTE_VALUE[raw] * powers[place], first) + lengths.astype(np.uint64) * _STEP)


@dataclass
class Runs:
    """Runs of a batch: hashes, byte ranges in the batch, and each text's first run (one more entry than texts)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def find_runs(
    raw: np.ndarray, bounds: np.ndarray, separates: np.ndarray, lower: bool = False, cuts: np.ndarray | None = None
) -> Runs:
    """The runs between separator bytes in the texts that ``text_bytes`` returned.

    ``lower`` folds A-Z.  ``cuts`` marks bytes inside runs at which a new one starts.
    """
    inside = ~separates[raw]
    edges = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    stops[edges[1:] - 1] = inside[edges[1:] - 1]
    if cuts is not None:
        begins |= cuts
        stops[:-1] |= cuts[1:]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    letters = raw[inside]
    hashes = hash_runs(LOWER[letters] if lower else letters, ends - starts)
    return Runs(hashes, starts, ends, np.searchsorted(starts, bounds))


def find_words(raw: np.ndarray, bounds: np.ndarray, lower: bool = False) -> Runs:
    return find_runs(raw, bounds, IS_SPACE, lower)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` successive words."""
    count = max(0, len(hashes) - size + 1)
    out = hashes[:count].copy()
    for i in range(1, size):
        out = mix(out * _STEP + hashes[i: i + count])
    return out
