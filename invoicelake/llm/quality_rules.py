"""Document quality: repetition and symbol counts, and perplexity under a model of each language.

The model joins three levels by modified Kneser-Ney discounting.  Pairs of successive
words are counted per language over all documents, so what the model knows grows with
them.  What is held back from the pairs seen is given to words by the number of
different words they follow, and what is held back there by their spelling, under a model of
sequences of four text symbols.  Text is folded to 32 symbols there (letters,
capital, digit, white space, punctuation, other signs, and letters beyond ASCII),
which bounds that part at 32 ** 4 sequences.

No task holds a whole language.  Documents are read in blocks.  Each block sends its
distinct pairs, as sorted hash arrays split by hash range, to the task that counts
that range, and gets their totals back.  Then it does the same with its words.

A document is rejected when the perplexity of its whole text lies above its language's band,
as for random characters and lists, or when its words, taken alone, are rarer or more common than
the language's texts have them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from invoicelake.llm.words import IS_SPACE, Runs, bound_batches, find_runs, find_words, mix, text_bytes, window_hashes
from invoicelake.operators.joins import join_small
from invoicelake.session import new_run_dir, releasing_shuffles, task_count, work_root

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
ORDER = 4
BITS = 5
# Words that the blocks of a task hold before they are written.
BLOCK_WORDS = 4_000_000
# Words and pairs are counted by hashes of 48 bits.  Among a billion pairs, one in 280,000 shares its count with another.
UNUSED_BITS = np.uint64(16)
# Pairs are counted, and blocks meet their answers, in so many rounds, which keeps the shuffles small.
COUNT_ROUNDS = 2
BLOCK_ROUNDS = 6
# The band reaches this many interquartile ranges beyond the quartiles of log perplexity,
# and further for a short text, whose perplexity varies more: by SHORT_TEXT / sqrt(words).
# It always reaches OWN_ERRORS sampling errors of the text's own mean, so that a few odd
# words don't cost a text its place where a language's texts are much alike.
BAND = 2.0
SHORT_TEXT = 3.0
OWN_ERRORS = 2.0
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_IS_NEWLINE = np.arange(256) == 10
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80

_FOLD = np.full(256, 29, np.int64)
_FOLD[ord("a"): ord("z") + 1] = np.arange(26)
_FOLD[ord("A"): ord("Z") + 1] = 26
_FOLD[IS_SPACE] = 27
_FOLD[list(b".,;:!?'\"()-")] = 28
_FOLD[list(b"0123456789")] = 30
_FOLD[128:] = 31

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SCORES = ("log_perplexity", "log_perplexity_error", "word_surprise", "word_surprise_error")


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between successive bounds."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def text_counts(raw: np.ndarray, bounds: np.ndarray, words: Runs) -> list[np.ndarray]:
    """Per text: words, characters in words, symbols, repeated lines, and words in repeated windows."""
    texts = len(bounds) - 1
    n_words = np.diff(words.bounds)
    word_chars = _sums(_STARTS_CHARACTER[raw] & ~IS_SPACE[raw], bounds)

    lines = find_runs(raw, bounds, _IS_NEWLINE)
    in_words = np.concatenate([[0], np.cumsum(~IS_SPACE[raw])])
    filled = in_words[lines.ends] > in_words[lines.starts]
    line_text = np.repeat(np.arange(texts), np.diff(lines.bounds))[filled]
    _, first = np.unique(mix(lines.hashes[filled] + line_text.astype(np.uint64)), return_index=True)
    n_dup_lines = np.bincount(line_text, minlength=texts) - np.bincount(line_text[first], minlength=texts)

    windows = window_hashes(words.hashes, WINDOW)
    word_text = np.repeat(np.arange(texts), n_words)
    at = np.flatnonzero(word_text[: len(windows)] == word_text[WINDOW - 1:]) if len(windows) else np.zeros(0, np.int64)
    _, group, count = np.unique(mix(windows[at] + word_text[at].astype(np.uint64)), return_inverse=True, return_counts=True)
    repeated = at[count[group] > 1]
    edge = np.zeros(len(word_text) + 1, np.int64)
    np.add.at(edge, repeated, 1)
    np.add.at(edge, repeated + WINDOW, -1)
    n_repeat_words = _sums(np.cumsum(edge[:-1]) > 0, words.bounds)
    return [n_words, word_chars, _sums(_IS_SYMBOL[raw], bounds), n_dup_lines, n_repeat_words]


def _grams(raw: np.ndarray) -> np.ndarray:
    """The packed sequence of ``ORDER`` symbols that starts at each byte but the last few."""
    folded = _FOLD[raw]
    count = max(0, len(folded) - ORDER + 1)
    grams = np.zeros(count, np.int64)
    for i in range(ORDER):
        grams = (grams << BITS) | folded[i: i + count]
    return grams


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(1 << BITS * ORDER, np.int64)
    for batch in batches:
        raw, bounds = text_bytes(batch.column(0))
        grams = _grams(raw)
        # Sequences across two texts don't count.
        inside = np.ones(len(grams), bool)
        for back in range(1, ORDER):
            across = bounds[1:-1] - back
            inside[across[(across >= 0) & (across < len(grams))]] = False
        seen += np.bincount(grams[inside], minlength=len(seen))
    grams = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(grams, pa.int64()), pa.array(seen[grams], pa.int64())], names=["gram", "n"])


# Sorted keys of sequences with their log probabilities, and of contexts with their log back-off weights.
# A key is the length above the packed symbols.
Model = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
_MODEL_TYPES = (np.int32, np.float32, np.int32, np.float32)


def discounts(n: list[int]) -> np.ndarray:
    """What is held back from a count of 0, 1, 2, and 3 or more, where ``n`` things were seen once, twice, thrice and four times."""
    n = [max(1, i) for i in n]
    unit = n[0] / (n[0] + 2 * n[1])
    return np.clip([0] + [i - (i + 1) * unit * n[i] / n[i - 1] for i in (1, 2, 3)], [0, 0.1, 0.1, 0.1], [0, 0.9, 1.8, 2.7])


def kneser_ney(grams: np.ndarray, counts: np.ndarray) -> Model:
    """The model of packed sequences with their counts, for all lengths up to ``ORDER``."""
    size = 1 << BITS
    table = np.zeros(size**ORDER, np.int64)
    table[grams] = counts
    levels = [table.reshape((size,) * ORDER)]
    while levels[0].ndim > 1:
        levels.insert(0, (levels[0] > 0).sum(axis=0))
    lower = np.full(size, 1 / size)
    parts = [(np.zeros(1, int), np.full(1, -BITS * np.log(2)), np.zeros(0, int), np.zeros(0))]
    for order, level in enumerate(levels, 1):
        cut = discounts([int((level == i).sum()) for i in (1, 2, 3, 4)])[np.minimum(level, 3)]
        total = level.sum(axis=-1, keepdims=True)
        weight = np.where(total > 0, cut.sum(axis=-1, keepdims=True) / np.maximum(total, 1), 1.0)
        lower = (level - cut) / np.maximum(total, 1) + weight * lower
        found, contexts = np.flatnonzero(level), np.flatnonzero(total)
        parts.append((found | order << BITS * ORDER, np.log(lower.ravel()[found]),
                      contexts | (order - 1) << BITS * ORDER, np.log(weight.ravel()[contexts])))
    return tuple(np.concatenate(p).astype(t) for p, t in zip(zip(*parts), _MODEL_TYPES))


def _find(keys: np.ndarray, order: int, packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the last ``order`` symbols of each sequence stand in ``keys``, and whether they do."""
    key = (packed & ((1 << BITS * order) - 1)) | order << BITS * ORDER
    at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
    return at, keys[at] == key


def _look_up(model: Model, grams: np.ndarray) -> np.ndarray:
    """The log probability of each sequence's last symbol after the others, backing off to shorter sequences."""
    keys, logs, contexts, backs = model
    result, left = np.zeros(len(grams)), np.arange(len(grams))
    for order in range(ORDER, -1, -1):
        at, hit = _find(keys, order, grams[left])
        result[left[hit]] += logs[at[hit]]
        left = left[~hit]
        if order:
            at, known = _find(contexts, order - 1, grams[left] >> BITS)
            result[left] += np.where(known, backs[at], 0)
    return result


def spelling_model(texts: DataFrame) -> np.ndarray:
    """The surprise of each possible sequence's last symbol after the others, fitted on every text."""
    counts = texts.select("text").mapInArrow(_count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    # At most 32 ** 4 rows, however many texts there are.
    found = counts.toArrow()
    if not len(found):
        return np.full(1 << BITS * ORDER, BITS * np.log(2), np.float32)
    model = kneser_ney(found["gram"].to_numpy(), found["n"].to_numpy())
    return -_look_up(model, np.arange(1 << BITS * ORDER)).astype(np.float32)


def spell(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, surprise: np.ndarray) -> np.ndarray:
    """The surprise of each word's symbols, and of the white space after it, when it stands alone."""
    sizes = ends - starts + 1
    first = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(first, sizes)
    at = np.repeat(starts, sizes) + place
    space = _FOLD[ord(" ")]
    symbols = np.where(place < np.repeat(sizes - 1, sizes), _FOLD[raw[np.minimum(at, len(raw) - 1)]], space)
    grams = symbols.copy()
    for back in range(1, ORDER):
        before = np.full(len(symbols), space)
        before[back:] = np.where(place[back:] >= back, symbols[:-back], space)
        grams |= before << BITS * back
    return np.add.reduceat(surprise[grams], first) if len(first) else np.zeros(0, np.float32)


def _block_type(carried: T.DataType) -> T.StructType:
    """A row is a block of documents of one language."""
    return T.StructType([
        T.StructField("block", T.StringType()), T.StructField("lang", T.StringType()), T.StructField("carried", T.ArrayType(carried)),
        *(T.StructField(name, T.ArrayType(T.LongType())) for name in COUNTS),
        *(T.StructField(name, T.BinaryType()) for name in ("types", "times", "spelled", "words")),
    ])


def pack(values: np.ndarray) -> bytes:
    """Compressed values: the first bytes of all come first, then their second bytes, as like bytes take less room together."""
    if not len(values):
        return b""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return len(values).to_bytes(4, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(packed: bytes, dtype: type) -> np.ndarray:
    if not packed:
        return np.zeros(0, dtype)
    count, size = int.from_bytes(packed[:4], "little"), np.dtype(dtype).itemsize
    planes = np.frombuffer(pa.decompress(packed[4:], count * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, count).T).view(dtype).ravel()


def _pieces(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.array([pack(values[..., a:b].ravel()) for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())


def _block(lang: str | None, held: list[tuple]) -> pa.RecordBatch:
    """The distinct words as sorted keys, and all texts as places in the list of these words, the most frequent first."""
    carried, counts, types, spelled, words = zip(*held)
    before = np.cumsum([0, *map(len, types)])
    # The start of a text stands before its first word, as a word that no text holds.
    keys, first, place = np.unique(np.concatenate([[np.uint64(0)], *types]), return_index=True, return_inverse=True)
    words = place[np.concatenate([w + n for w, n in zip(words, before)]) + 1]
    times = np.bincount(words, minlength=len(keys))
    rank = np.empty(len(keys), np.int32)
    rank[np.argsort(-times, kind="stable")] = np.arange(len(keys))
    # Beyond a surprise of 700 a spelling's probability is zero in any case.
    spelled = np.minimum(np.concatenate([[0], *spelled])[first], 700).astype(np.float16)
    carried = pa.concat_arrays(carried)
    columns = {
        "block": pa.array([uuid.uuid4().hex]), "lang": pa.array([lang], pa.string()),
        "carried": pa.ListArray.from_arrays(pa.array([0, len(carried)], pa.int32()), carried),
        **{name: pa.array([np.concatenate(c)], pa.list_(pa.int64())) for name, c in zip(COUNTS, zip(*counts))},
        "types": pa.array([pack(np.diff(keys, prepend=keys[:1]))]), "times": pa.array([pack(times)]),
        "spelled": pa.array([pack(spelled)]), "words": pa.array([pack(rank[words])]),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def _to_blocks(surprise) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str | None, list[tuple]] = {}
        size = 0
        for batch in batches:
            raw, bounds = text_bytes(batch.column("text"))
            words = find_words(raw, bounds)
            counts = text_counts(raw, bounds, words)
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            for lang in dict.fromkeys(langs.tolist()):
                rows = np.array([x == lang for x in langs])
                own = np.flatnonzero(np.repeat(rows, np.diff(words.bounds)))
                types, first, place = np.unique(words.hashes[own] >> UNUSED_BITS, return_index=True, return_inverse=True)
                spelled = spell(raw, words.starts[own[first]], words.ends[own[first]], surprise.value)
                held.setdefault(lang, []).append((
                    batch.column("carried").filter(pa.array(rows)), [c[rows] for c in counts], types, spelled, place.astype(np.int32),
                ))
            size += len(words.hashes) + len(langs)
            if size > BLOCK_WORDS:
                yield from (_block(*block) for block in held.items())
                held, size = {}, 0
        yield from (_block(*block) for block in held.items())

    return run


@dataclass
class Pairs:
    """A block's distinct words, and its distinct pairs of successive words sorted by key."""

    types: np.ndarray
    times: np.ndarray
    keys: np.ndarray
    before: np.ndarray
    after: np.ndarray
    pair_times: np.ndarray
    # The word and the pair at each place of the texts.
    words: np.ndarray
    pairs: np.ndarray

    @classmethod
    def of(cls, block: dict) -> Pairs:
        types, times = np.cumsum(unpack(block["types"], np.uint64), dtype=np.uint64), unpack(block["times"], np.int64)
        words = np.argsort(-times, kind="stable")[unpack(block["words"], np.int32)]
        sizes = np.array(block["n_words"], np.int64)
        before = np.roll(words, 1)
        before[(np.cumsum(sizes) - sizes)[sizes > 0]] = 0
        both, pairs, pair_times = np.unique(before * len(types) + words, return_inverse=True, return_counts=True)
        before, after = np.divmod(both, len(types))
        keys = mix(mix(types[before]) + types[after]) >> UNUSED_BITS
        order = np.argsort(keys)
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order))
        return cls(types, times, keys[order], before[order], after[order], pair_times[order], words, place[pairs])


_ASKED = "block string, lang string, part int, keys binary, numbers binary"


def _ask(block: dict, keys: np.ndarray, numbers: np.ndarray, parts: int) -> pa.RecordBatch:
    """Sorted keys with their numbers in this block, a row for each range of keys."""
    part = (keys * np.uint64(parts)) >> np.uint64(64 - int(UNUSED_BITS))
    used, starts = np.unique(part, return_index=True)
    ranges = np.append(starts, len(keys))
    # A range starts with a whole key, the others follow as distances.
    gaps = np.diff(keys, prepend=keys[:1])
    gaps[starts] = keys[starts]
    return pa.RecordBatch.from_arrays(
        [pa.array([block["block"]] * len(used), pa.string()), pa.array([block["lang"]] * len(used), pa.string()),
         pa.array(used.astype(np.int32)), _pieces(gaps, ranges), _pieces(numbers, ranges)],
        names=["block", "lang", "part", "keys", "numbers"],
    )


def _ask_for_pairs(parts: int, turn: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                block = batch.slice(i, 1).to_pylist()[0]
                pairs = Pairs.of(block)
                asked = _ask(block, pairs.keys, pairs.pair_times, parts)
                yield asked.filter(pa.array(asked["part"].to_numpy() % COUNT_ROUNDS == turn))

    return run


_ANSWERS = "block string, lang string, part int, totals binary, figures array<long>"


def _seen(totals: np.ndarray) -> list[int]:
    """How many things were seen once, twice, thrice and four times."""
    return [int((totals == i).sum()) for i in (1, 2, 3, 4)]


def _add_up(asked: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The totals of each number by key, the first place and all places of the keys, and where each block's keys start."""
    keys = [np.cumsum(unpack(k, np.uint64), dtype=np.uint64) for k in asked["keys"].to_pylist()]
    numbers = np.concatenate([unpack(n, np.int64).reshape(-1, len(k)) for n, k in zip(asked["numbers"].to_pylist(), keys)], axis=1)
    types, first, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    totals = np.array([np.bincount(place, n, len(types)) for n in numbers]).astype(np.int64)
    return totals, first, place, np.cumsum([0, *map(len, keys)])


def _answer(asked: pa.Table, totals: np.ndarray, bounds: np.ndarray, figures: list[int]) -> pa.Table:
    # The range's own figures stand in its first row only, so that they can be summed over all rows.
    rows = [figures] + [[0] * len(figures)] * (len(asked) - 1)
    return asked.select(["block", "lang", "part"]).append_column("totals", _pieces(totals, bounds)).append_column(
        "figures", pa.array(rows, pa.list_(pa.int64()))
    )


def _count_pairs(asked: pa.Table) -> pa.Table:
    """Twice the count of each pair in its language, and one more for the first block that asks, which speaks for the pair."""
    (totals,), first, place, bounds = _add_up(asked)
    answers = 2 * totals[place]
    answers[first] += 1
    return _answer(asked, answers, bounds, _seen(totals))


def _count_words(asked: pa.Table) -> pa.Table:
    totals, _, place, bounds = _add_up(asked)
    times, preceded = totals[:2]
    return _answer(asked, totals[:, place], bounds, [int(times.sum()), int((times > 0).sum()), int(preceded.sum()), *_seen(times), *_seen(preceded)])


def _totals(answers: pa.Table) -> np.ndarray:
    """The totals of all ranges in the order of their keys."""
    return np.concatenate([unpack(t, np.int64) for t in answers.sort_by("part")["totals"].to_pylist()] or [np.zeros(0, np.int64)])


def _ask_for_words(parts: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For each word: how often it occurs, how many different words precede it, how often a word follows it,
    and how many different words follow it once, twice and more often.

    Different words are counted by the blocks that speak for their pairs, so that each pair counts once.
    """
    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        block = blocks.to_pylist()[0]
        pairs = Pairs.of(block)
        total, speaks = np.divmod(_totals(answers), 2)
        size = len(pairs.types)
        numbers = [pairs.times, np.bincount(pairs.after, speaks, size), np.bincount(pairs.before, pairs.pair_times, size)]
        numbers += [np.bincount(pairs.before, speaks * (np.minimum(total, 3) == i), size) for i in (1, 2, 3)]
        return pa.Table.from_batches([_ask(block, pairs.types, np.array(numbers).astype(np.int64), parts)])

    return run


def smoothed(counts: np.ndarray, cut: np.ndarray, kept_back: np.ndarray | float, lower: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """The probability of things seen ``counts`` times of ``total``: each count is cut, and what that keeps back is dealt out by ``lower``."""
    return (counts - cut[np.minimum(counts, 3)] + kept_back * lower) / total


def _kept_back(cut: np.ndarray, seen: list[int], n_types: int) -> float:
    return cut[1] * seen[0] + cut[2] * seen[1] + cut[3] * (n_types - seen[0] - seen[1])


def _means(values: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
    """The mean of each text's values and its sampling error, null for texts without words."""
    sizes = np.diff(bounds)
    n = np.maximum(sizes, 1)
    mean = _sums(values, bounds) / n
    error = np.sqrt(_sums((values - np.repeat(mean, sizes)) ** 2, bounds) / n) / np.sqrt(n)
    return [pa.array(x, pa.float64(), mask=sizes == 0) for x in (mean, error)]


def _score(blocks: pa.Table, answers: pa.Table) -> pa.Table:
    """The surprise of the words of one block's documents, after the word before and alone."""
    block = blocks.to_pylist()[0]
    pairs = Pairs.of(block)
    of_pairs = pc.equal(answers["kind"], "pairs")
    count = _totals(answers.filter(of_pairs)) // 2
    ranges = answers.filter(pc.invert(of_pairs)).sort_by("part")["totals"].to_pylist()
    times, preceded, followed, *kinds = np.concatenate([unpack(t, np.int64).reshape(6, -1) for t in ranges], axis=1)
    n_words, n_types, n_pairs, *seen = block["of_words"]
    spelled = np.exp(-unpack(block["spelled"], np.float16).astype(np.float64))

    cut = discounts(seen[:4])
    alone = smoothed(times, cut, _kept_back(cut, seen[:4], n_types), spelled, max(1, n_words))
    cut = discounts(seen[4:])
    lower = smoothed(preceded, cut, _kept_back(cut, seen[4:], n_types), spelled, max(1, n_pairs))
    cut = discounts(block["of_pairs"] or [0] * 4)
    after = smoothed(count, cut, (cut[1:] @ np.array(kinds))[pairs.before], lower[pairs.after], followed[pairs.before])

    bounds = np.cumsum([0, *block["n_words"]])
    # The start of a text is no word, so its own probability may be zero.
    scores = [*_means(-np.log(after)[pairs.pairs], bounds), *_means(-np.log(alone[pairs.words]), bounds)]
    carried = blocks["carried"].combine_chunks().flatten()
    return pa.table({
        "carried": carried, "lang": pa.array([block["lang"]] * len(carried), pa.string()),
        **{name: pa.array(block[name], pa.int64()) for name in COUNTS}, **dict(zip(SCORES, scores)),
    })


def _with_answers(blocks: DataFrame, answers: DataFrame, step: Callable[[pa.Table, pa.Table], pa.Table], schema: T.StructType | str) -> DataFrame:
    """Run ``step`` on every block with its answers, in rounds, so that only a part of the blocks is shuffled at a time."""
    found = []
    for turn in range(BLOCK_ROUNDS):
        now = F.pmod(F.xxhash64("block"), F.lit(BLOCK_ROUNDS)) == turn
        with releasing_shuffles(blocks.sparkSession):
            found.append(
                blocks.where(now).groupBy("block").cogroup(answers.where(now).groupBy("block")).applyInArrow(step, schema).checkpoint()
            )
    return reduce(DataFrame.unionByName, found)


def _figures(answers: DataFrame, name: str, count: int) -> DataFrame:
    return answers.groupBy(F.col("lang").alias("of")).agg(F.array(*(F.sum(F.col("figures")[i]) for i in range(count))).alias(name))


def with_features(texts: DataFrame) -> DataFrame:
    """``carried, lang, features`` for rows of ``carried, lang, text``.

    ``features`` holds the counts, the log perplexity, the mean surprise of the words
    alone, and the sampling errors of both; these are null for texts without words.
    """
    spark = texts.sparkSession
    parts = task_count(spark)
    surprise = spark.sparkContext.broadcast(spelling_model(texts))
    # Written, since a block that were read again could hold other documents.
    path = new_run_dir(spark, "blocks") + "/rows"
    texts.select("carried", "lang", "text").mapInArrow(
        _to_blocks(surprise), _block_type(texts.schema["carried"].dataType)
    ).write.option("compression", "zstd").parquet(path)
    blocks = spark.read.parquet(path)
    counted = []
    for turn in range(COUNT_ROUNDS):
        asked = blocks.select("block", "lang", "n_words", "types", "times", "words").mapInArrow(_ask_for_pairs(parts, turn), _ASKED)
        with releasing_shuffles(spark):
            counted.append(asked.groupBy("lang", "part").applyInArrow(_count_pairs, _ANSWERS).checkpoint())
    pairs = reduce(DataFrame.unionByName, counted)
    asked = _with_answers(blocks.select("block", "lang", "n_words", "types", "times", "words"), pairs, _ask_for_words(parts), _ASKED)
    with releasing_shuffles(spark):
        words = asked.groupBy("lang", "part").applyInArrow(_count_words, _ANSWERS).checkpoint()
    known = blocks
    for figures in (_figures(pairs, "of_pairs", 4), _figures(words, "of_words", 11)):
        known = join_small(known, figures, F.col("lang").eqNullSafe(F.col("of")), "left").drop("of")
    answers = pairs.select("block", "part", "totals", F.lit("pairs").alias("kind")).unionByName(
        words.select("block", "part", "totals", F.lit("words").alias("kind"))
    )
    schema = T.StructType([
        T.StructField("carried", blocks.schema["carried"].dataType.elementType), T.StructField("lang", T.StringType()),
        *(T.StructField(c, T.LongType()) for c in COUNTS),
        *(T.StructField(c, T.DoubleType()) for c in SCORES),
    ])
    return _with_answers(known, answers, _score, schema).select("carried", "lang", F.struct(*COUNTS, *SCORES).alias("features"))


def fails_rules(features: str = "features") -> F.Column:
    """True for texts of few words, or made mostly of repeated passages."""
    words, repeated = F.col(f"{features}.n_words"), F.col(f"{features}.n_repeat_words")
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)


def perplexity_bands(scored: DataFrame) -> DataFrame:
    """``band_lang, log_perplexity, word_surprise``: each language's quartiles, from all documents that pass the other rules."""
    return scored.where(~fails_rules()).groupBy(F.col("lang").alias("band_lang")).agg(
        *(F.percentile_approx(f"features.{score}", [0.25, 0.75], 10_000).alias(score) for score in ("log_perplexity", "word_surprise"))
    )


def _beyond(score: str) -> tuple[F.Column, F.Column]:
    """Whether a document's score lies below and above its language's band."""
    value, low, high = F.col(f"features.{score}"), F.col(f"band.{score}")[0], F.col(f"band.{score}")[1]
    reach = F.greatest(
        BAND * F.greatest(high - low, F.lit(0.01)) * (1 + SHORT_TEXT / F.sqrt(F.greatest("features.n_words", F.lit(1)))),
        OWN_ERRORS * F.col(f"features.{score}_error"),
    )
    return value < low - reach, value > high + reach


def judge(scored: DataFrame, bands: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to documents with ``features``.

    A low perplexity is no fault: the pairs of a good text are well known, too, where copies of it exist.
    """
    outside = _beyond("log_perplexity")[1] | _beyond("word_surprise")[0] | _beyond("word_surprise")[1]
    return (
        join_small(scored, bands.select("band_lang", F.struct("log_perplexity", "word_surprise").alias("band")),
                   F.col("lang").eqNullSafe(F.col("band_lang")), "left")
        .withColumn("base_failed", fails_rules())
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(outside, F.lit(False)))
        .drop("band_lang", "band")
    )


def document_quality(documents: DataFrame) -> DataFrame:
    """``doc_id, lang, features, base_failed, kept`` for every row.

    Null and empty texts have no words and fail.  Rows without a language are
    taken as one language.  Repeated rows are judged alike.
    """
    spark = documents.sparkSession
    bound_batches(spark)
    work_root(spark)
    scored = with_features(documents.select(F.col("doc_id").alias("carried"), "lang", "text"))
    return judge(scored, perplexity_bands(scored)).withColumnRenamed("carried", "doc_id")


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that pass the rules and lie in their language's band, columns unchanged.

    Null and empty texts have too few words and go.  Repeated rows stay or go together.
    """
    spark = documents.sparkSession
    bound_batches(spark)
    work_root(spark)
    # A verdict follows from language and text alone, so two hashes of both stand for them.
    key = F.struct(F.xxhash64("lang", "text").alias("a"), F.xxhash64(F.lit(1), "text", "lang").alias("b"))
    scored = with_features(documents.select(key.alias("carried"), "lang", "text"))
    rejected = judge(scored, perplexity_bands(scored)).where("not kept").select(F.col("carried").alias("key")).distinct()
    # The row is kept as one column, so that none of its columns can clash with the key.
    rows = documents.select(key.alias("key"), F.struct(*documents.columns).alias("document"))
    return join_small(rows, rejected, "key", "left_anti").select("document.*")
