"""Near-duplicate documents by a chosen-path similarity join over word shingles.

Every document is a set of hashed word shingles.  Equal sets form one class at
once.  Each of several independent trees then sends a class down a path chosen
by minwise tokens of its set: similar sets choose the same tokens, so they meet
in the same node, while unrelated sets part at the first branches.

Small nodes are compared exhaustively on full sets.  In a larger node, the sets
that are most similar to the others are compared with every member, which ties a
group of copies to its original.  Large nodes that still hold several groups
afterwards are compared in full when few sets lie outside the largest group.
Otherwise their members branch further, by 1 / threshold tokens per level, so
that a similar pair is expected to share a branch at every depth.  What is still
large at the last depth is compared in full, in pairs of blocks.

A pair of similarity s meets in one tree with probability s ** first depth, so
ten trees of first depth 3 bring together 99.99% of the pairs at 0.85 and more of
those above; members of a group are found again through each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoicelake.llm.words import bound_batches, find_words, mix, text_bytes, window_hashes
from invoicelake.operators.graph import component_links
from invoicelake.operators.joins import join_small
from invoicelake.session import releasing_shuffles, work_root

TREES = 10
# Later trees skip nodes whose sets the earlier ones have already joined.
PASSES = (range(0, 2), range(2, TREES))
FIRST_DEPTH, LAST_DEPTH = 3, 12
# A large node's members take this many tokens more before its parts are counted again.
STEP = 3
# A node is compared exhaustively up to this many sets and shingles.
NODE_SETS = 400
NODE_SHINGLES = 2_000_000
# Sets of a larger node that are compared with all its members, and about how many
# members tell which tokens are typical of the node.
PIVOTS = 8
TYPICAL_SETS = 1_000

# Shingles of a very long text are hashed in slices of this many.
_SLICE = 100_000
_SEEDS = mix(np.arange(1, TREES * LAST_DEPTH + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one none."""
    found = find_words(*text_bytes(texts), lower=True)
    shingles = window_hashes(found.hashes, words)
    sets = []
    for first, last in zip(found.bounds[:-1], found.bounds[1:]):
        if last - first >= words:
            sets.append(np.unique(shingles[first: last - words + 1]))
        elif last > first:
            sets.append(window_hashes(found.hashes[first:last], last - first) + np.uint64(last - first))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def _fingerprint(shingles: np.ndarray) -> bytes:
    halves = [mix(shingles).sum(dtype=np.uint64), mix(shingles ^ np.uint64(0x5555)).sum(dtype=np.uint64)]
    return np.array(halves, np.uint64).tobytes()


def _paths(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The set's node at the first depth of each tree, and a byte of each token for the depths below."""
    chosen = np.empty((TREES, LAST_DEPTH), np.uint64)
    for tree, seeds in enumerate(_SEEDS.reshape(TREES, LAST_DEPTH, 1)):
        lowest = [
            ((part ^ (seeds >> np.uint64(7))) * seeds).min(axis=1)
            for part in np.split(shingles, range(_SLICE, len(shingles), _SLICE))
        ]
        chosen[tree] = np.min(lowest, axis=0)
    node = mix(np.arange(TREES, dtype=np.uint64))
    for depth in range(FIRST_DEPTH):
        node = mix(node * np.uint64(31) + chosen[:, depth])
    return node.view(np.int64), chosen[:, FIRST_DEPTH:].astype(np.uint8).view(np.int8).ravel()


def _sign(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column(1), words)
            paths = [_paths(s) if len(s) else (None, None) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_fingerprint(s) if len(s) else None for s in sets], pa.binary()),
                    pa.array([nodes for nodes, _ in paths], pa.list_(pa.int64())),
                    pa.array([tokens for _, tokens in paths], pa.list_(pa.int8())),
                ],
                names=["doc_id", "n_shingles", "class", "nodes", "tokens"],
            )

    return run


def _read_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column(0), words)
            yield pa.RecordBatch.from_arrays(
                [pa.array([_fingerprint(s) for s in sets], pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())],
                names=["class", "shingles"],
            )

    return run


def link_sets(sets: list[np.ndarray], percent: int, groups: list | None = None) -> list[int]:
    """For each set the index of its group's first set, linking sets by exact Jaccard similarity.

    ``groups`` names groups that are known already.  Sets of one group are not
    compared again.
    """
    first_of: dict = {}
    group = np.array([first_of.setdefault(g, i) for i, g in enumerate(groups or range(len(sets)))])
    sizes = np.array([len(s) for s in sets])
    for i in range(1, len(sets)):
        fits = (100 * np.minimum(sizes[:i], sizes[i]) >= percent * np.maximum(sizes[:i], sizes[i])) & (group[:i] != group[i])
        for j in fits.nonzero()[0]:
            if group[i] == group[j]:
                continue
            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                low, high = sorted((group[i], group[j]))
                group[group == high] = low
    return group.tolist()


def _compare(percent: int):
    def links(members: dict[bytes, tuple[bytes, np.ndarray]]) -> Iterator[tuple[bytes, bytes]]:
        names = list(members)
        groups, sets = [g for g, _ in members.values()], [s for _, s in members.values()]
        for i, first in enumerate(link_sets(sets, percent, groups)):
            if i != first:
                yield names[i], names[first]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, members = None, {}
        for batch in batches:
            found: list[tuple[bytes, bytes]] = []
            for at, name, component, shingles in zip(*(column.to_pylist() for column in batch.columns)):
                if at != node:
                    found += links(members)
                    node, members = at, {}
                members[name] = component, np.frombuffer(shingles, np.uint64)
            yield _edges(found)
        yield _edges(list(links(members)))

    return run


def _edges(found: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([a for a, _ in found], pa.binary()), pa.array([b for _, b in found], pa.binary())], names=["src", "dst"]
    )


def _blocks(sets: F.Column, shingles: F.Column) -> F.Column:
    return F.ceil(F.greatest(sets / NODE_SETS, shingles / NODE_SHINGLES))


def _with_pivots(members: DataFrame) -> DataFrame:
    """Large nodes in blocks that all hold the node's pivots, the sets most similar to the others.

    A set's tokens agree with another's as often as the sets are similar, so the
    pivots are those with most of the tokens that are typical of the node.
    """
    some = members.where(F.pmod(F.xxhash64("class"), F.ceil(F.col("sets") / TYPICAL_SETS)) == 0)
    tokens = TREES * (LAST_DEPTH - FIRST_DEPTH)
    typical = some.groupBy("node").agg(F.array(*[F.mode(F.col("tokens")[i]) for i in range(tokens)]).alias("typical"))
    agree = F.zip_with("tokens", "typical", lambda a, b: (a == b).cast("int"))
    scored = join_small(members, typical, "node").select(
        "class", "component", "node", "blocks", F.aggregate(agree, F.lit(0), lambda a, b: a + b).alias("score")
    )
    pivots = (
        scored.groupBy("node", F.pmod(F.xxhash64("class"), F.lit(PIVOTS)).alias("_slot"))
        .agg(F.max(F.struct("score", "class"))["class"].alias("class"))
        .select("node", "class", F.lit(True).alias("pivot"))
    )
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    own = F.array(F.pmod(F.xxhash64("class"), F.col("blocks")))
    return join_small(scored, pivots, ["node", "class"], "left").select(
        "class", "component", "node", F.col("pivot").isNull().alias("later"), F.explode(F.when(F.col("pivot"), every).otherwise(own)).alias("block")
    ).select("class", "component", F.xxhash64("node", "block").alias("node"), "later")


def _shared_nodes(classes: DataFrame, trees: range) -> tuple[DataFrame, DataFrame]:
    """``class, component, node, later`` for the first nodes of ``trees`` that hold more than one component.

    Also ``class, tree, node`` for those too large for exhaustive comparison.
    Sets with ``later`` false are compared first.
    """
    at = classes.select(
        "class", "component", "n_shingles", F.posexplode(F.slice("nodes", trees.start + 1, len(trees))).alias("tree", "node")
    ).withColumn("tree", F.col("tree") + trees.start)
    sizes = (
        at.groupBy("node")
        .agg(F.count(F.lit(1)).alias("sets"), F.sum("n_shingles").alias("shingles"),
             F.min("component").alias("_low"), F.max("component").alias("_high"))
        .where("_low < _high")
        .select("node", "sets", _blocks(F.col("sets"), F.col("shingles")).alias("blocks"))
    )
    met = at.join(sizes, "node").checkpoint()
    shared = met.where("blocks = 1").select("class", "component", "node", F.lit(True).alias("later"))
    large = met.where("blocks > 1")
    if not large.isEmpty():
        shared = shared.unionByName(_with_pivots(large.join(classes.select("class", "tokens"), "class")))
    return shared, large.select("class", "tree", "node")


def _in_full(members: DataFrame) -> DataFrame:
    """Nodes in pairs of blocks, so that every two sets of different components meet.

    The largest component has blocks of its own, which needn't meet each other.
    """
    inside = F.col("component") == F.col("main")
    key = F.xxhash64("class")
    own = F.when(inside, F.col("rest_blocks") + F.pmod(key, F.col("main_blocks"))).otherwise(F.pmod(key, F.col("rest_blocks")))
    others = F.col("rest_blocks") + F.when(inside, 0).otherwise(F.col("main_blocks"))
    return (
        members.select("class", "component", "node", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), others - 1)).alias("other"))
        .where("own != other")
        .select("class", "component", F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("node"),
                F.lit(True).alias("later"))
    )


def _branch(members: DataFrame, depth: int, percent: int) -> DataFrame:
    """``members`` in the nodes ``STEP`` tokens further down, on average 100 / ``percent`` ways per token."""
    below = LAST_DEPTH - FIRST_DEPTH
    for level in range(depth - FIRST_DEPTH, depth - FIRST_DEPTH + STEP):
        ways = F.floor(F.lit(100 / percent) + F.pmod(F.xxhash64("node", F.lit(level)), F.lit(1000)) / 1000).cast("int")
        token = F.transform(
            F.sequence(F.lit(0), ways - 1),
            lambda way: F.xxhash64("node", way, F.col("tokens")[F.pmod(F.col("tree") + way, F.lit(TREES)) * below + level]),
        )
        members = members.withColumn("node", F.explode(token))
    return members


def _divided_nodes(classes: DataFrame, large: DataFrame, percent: int) -> DataFrame | None:
    """As ``_shared_nodes``, for those of the ``large`` nodes that still hold more than one component."""
    here, shared = classes.drop("nodes").join(large, "class"), None
    for depth in range(FIRST_DEPTH, LAST_DEPTH + 1, STEP):
        parts = here.groupBy("node", "component").agg(F.count(F.lit(1)).alias("sets"), F.sum("n_shingles").alias("shingles"))
        sizes = (
            parts.groupBy("node")
            .agg(F.count(F.lit(1)).alias("parts"), F.sum("sets").alias("sets"), F.sum("shingles").alias("shingles"),
                 F.max(F.struct("sets", "shingles", "component")).alias("most"))
            .where("parts > 1")
            .select("node", "sets", F.col("most.component").alias("main"),
                    _blocks(F.col("sets"), F.col("shingles")).alias("blocks"),
                    _blocks(F.col("most.sets"), F.col("most.shingles")).alias("main_blocks"),
                    _blocks(F.col("sets") - F.col("most.sets"), F.col("shingles") - F.col("most.shingles")).alias("rest_blocks"))
        )
        met = join_small(here, sizes, "node").checkpoint()
        if met.isEmpty():
            break
        full = F.lit(depth == LAST_DEPTH) | (F.col("rest_blocks") == 1)
        compared = _in_full(met.where(full))
        rest = met.where(~full)
        done = rest.isEmpty()
        if not done:
            compared = compared.unionByName(_with_pivots(rest))
        shared = compared if shared is None else shared.unionByName(compared)
        if done:
            break
        here = _branch(rest.select("class", "component", "n_shingles", "tokens", "tree", "node"), depth, percent)
    return shared


def _labelled(classes: DataFrame, links: DataFrame | None) -> DataFrame:
    """``classes`` with the ``component`` that ``links`` put each class into, its own at first."""
    if links is None:
        return classes.withColumn("component", F.col("class"))
    groups = component_links(links).withColumnRenamed("node", "class")
    return classes.join(groups, "class", "left").withColumn("component", F.coalesce("component", "class"))


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents``.

    Two documents are linked when 100 * shared shingles >= ``percent`` * all
    shingles of both.  ``component_id`` is the smallest id reachable over links,
    and ``kept`` marks the document that carries it.  Null, empty and blank texts
    have no shingles, are linked with nothing and stay.  Repeated rows are copies
    like any other.  A row without an id belongs to its group but names none, and
    is kept only when no row of its group has an id.
    """
    spark = documents.sparkSession
    bound_batches(spark)
    work_root(spark)
    texts = documents.select("doc_id", "text")
    signed = texts.mapInArrow(
        _sign(words), "doc_id long, n_shingles long, class binary, nodes array<long>, tokens array<tinyint>"
    ).checkpoint()
    with releasing_shuffles(spark):
        classes = signed.where("class is not null").groupBy("class").agg(
            F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("nodes").alias("nodes"),
            F.first("tokens").alias("tokens"),
        ).checkpoint()

    def compared(shared: DataFrame) -> DataFrame:
        ids = classes.join(shared, "class", "left_semi").select(F.col("first_id").alias("doc_id"))
        # Rows without an id can't be picked by it, so all of them are read.
        members = join_small(texts, ids, "doc_id", "left_semi").unionByName(texts.where("doc_id is null"))
        sets = members.select("text").mapInArrow(_read_sets(words), "class binary, shingles binary")
        return (
            shared.join(sets, "class")
            .select("node", "class", "component", "shingles", "later")
            .repartition("node")
            .sortWithinPartitions("node", "later")
            .drop("later")
            .mapInArrow(_compare(percent), "src binary, dst binary")
            .checkpoint()
        )

    links = large = None
    with releasing_shuffles(spark):
        for trees in PASSES:
            shared, too_large = _shared_nodes(_labelled(classes, links), trees)
            found = compared(shared)
            links = found if links is None else links.unionByName(found)
            large = too_large if large is None else large.unionByName(too_large)
        if not large.isEmpty():
            divided = _divided_nodes(_labelled(classes, links), large, percent)
            if divided is not None:
                links = links.unionByName(compared(divided))
    grouped = _labelled(classes, links).select("class", "first_id", "component")
    named = grouped.join(grouped.groupBy("component").agg(F.min("first_id").alias("component_id")), "component")
    return (
        signed.drop("nodes", "tokens")
        .join(named.select("class", "component_id"), "class", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.expr("doc_id <=> component_id").alias("kept"))
    )
