"""Hard negatives for training embeddings, found with bounds along trees of anchors.

An anchor's positives are its best matches of the same label.  A hard negative is
a row of another label that scores nearly as high, inside a window below the
positive's score.  Scores are inner products of integer vectors, so they are exact.

Anchors that lie close together form a block and are joined by a spanning tree
with short edges.  Only the root is scored against all rows.  A child's scores
differ from its parent's by no more than the length of the edge times the row's
norm, so rows whose bounds lie outside what the child looks for are skipped, and
the others are scored again.

Rows are dealt into chunks of bounded size and every block of anchors visits every
chunk.  A chunk returns its best few rows for an anchor; Spark merges those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from invoicelake.llm.vectors import common_dimension, matrix
from invoicelake.session import new_run_dir

# Anchors in a tree, and rows that a task compares with them at once.
BLOCK = 256
CHUNK_ROWS = 65_536
# Anchors whose first components agree in sign are likely neighbours.
SIGNS = 16

_BLOCK = "block long, ids binary, labels binary, vectors binary, parents binary, scores binary"
_FOUND = "anchor_id long, positive int, other_id long, score long"


def spanning_tree(vectors: np.ndarray) -> list[tuple[int, int]]:
    """``anchor, parent`` for every anchor, a parent before its children; the first one's parent is -1.

    The largest branch of an anchor comes last, so that few anchors have branches open at a time.
    """
    size = len(vectors)
    squares = (vectors * vectors).sum(axis=1)
    nearest, parent = np.full(size, np.inf), np.zeros(size, int)
    open_ = np.ones(size, bool)
    joined, at = [0], 0
    for _ in range(size - 1):
        open_[at] = False
        apart = squares + squares[at] - 2 * (vectors @ vectors[at])
        closer = open_ & (apart < nearest)
        nearest[closer], parent[closer] = apart[closer], at
        at = int(np.where(open_, nearest, np.inf).argmin())
        joined.append(at)
    branch = np.ones(size, int)
    children: list[list[int]] = [[] for _ in range(size)]
    for child in reversed(joined[1:]):
        branch[parent[child]] += branch[child]
        children[parent[child]].append(child)
    order, stack = [], [(0, -1)]
    while stack:
        at, above = stack.pop()
        order.append((at, above))
        stack += [(child, at) for child in sorted(children[at], key=lambda c: -branch[c])]
    return order


def _blocks(dimension: int, positives: int):
    """Anchors in the order of their signs as blocks, each with its tree."""
    def pack(first: int, rows: list[dict]) -> pa.RecordBatch:
        vectors = np.array([r["x"] for r in rows], np.int64).reshape(len(rows), dimension)
        order = spanning_tree(vectors.astype(float))
        place = {at: i for i, (at, _) in enumerate(order)}
        picked = [at for at, _ in order]
        scores = np.full((len(rows), positives), np.iinfo(np.int64).min)
        for i, at in enumerate(picked):
            own = rows[at]["positives"] or []
            scores[i, :len(own)] = own
        columns = [
            np.array([rows[at]["vec_id"] for at in picked], np.int64), np.array([rows[at]["label"] for at in picked], np.int64),
            vectors[picked], np.array([place.get(above, -1) for _, above in order], np.int64), scores,
        ]
        return pa.RecordBatch.from_arrays(
            [pa.array([first]), *(pa.array([c.tobytes()], pa.binary()) for c in columns)], names=[c.split()[0] for c in _BLOCK.split(", ")]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            held += batch.to_pylist()
            while len(held) >= BLOCK:
                yield pack(held[0]["vec_id"], held[:BLOCK])
                held = held[BLOCK:]
        if held:
            yield pack(held[0]["vec_id"], held)

    return run


def _best(scores: np.ndarray, rows: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` of ``rows`` with the highest scores; earlier rows first in a tie."""
    if len(rows) > most:
        enough = np.partition(scores, len(rows) - most)[len(rows) - most]
        above = np.flatnonzero(scores > enough)
        chosen = np.concatenate([above, np.flatnonzero(scores == enough)[: most - len(above)]])
        scores, rows = scores[chosen], rows[chosen]
    return rows[np.lexsort((rows, -scores))]


class _Chunk:
    """Rows in the order of their ids, and what blocks of anchors find among them."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order].astype(float)
        # Rounding may not shrink a bound.
        self.norms = np.sqrt((self.vectors**2).sum(axis=1)) * (1 + 1e-9) + 1e-6

    def walk(self, anchors: np.ndarray, parents: np.ndarray, wanted) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``anchor, rows, scores`` for the rows whose bounds ``wanted(anchor, low, high)`` accepts."""
        children = np.bincount(parents[parents >= 0], minlength=len(anchors))
        bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for at, above in enumerate(parents):
            if above < 0:
                rows = np.arange(len(self.ids))
                low = high = self.vectors @ anchors[at]
            else:
                reach = np.sqrt(((anchors[at] - anchors[above]) ** 2).sum()) * self.norms
                low, high = bounds[above]
                low, high = low - reach, high + reach
                children[above] -= 1
                if not children[above]:
                    del bounds[above]
                rows = np.flatnonzero(wanted(at, low, high))
                low[rows] = high[rows] = self.vectors[rows] @ anchors[at]
            if children[at]:
                bounds[at] = low, high
            yield at, rows, low[rows]

    def positives(self, block: dict[str, np.ndarray], most: int) -> Iterator[tuple[int, int, int, int]]:
        def wanted(at: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            own = (self.labels == block["labels"][at]) & (self.ids != block["ids"][at])
            lows = low[own]
            # What can't reach the last of the best lower bounds isn't among the best.
            return own & (high >= np.partition(lows, len(lows) - most)[len(lows) - most]) if len(lows) > most else own

        for at, rows, scores in self.walk(block["vectors"], block["parents"], wanted):
            fit = (self.labels[rows] == block["labels"][at]) & (self.ids[rows] != block["ids"][at])
            for row in _best(scores[fit], rows[fit], most):
                yield block["ids"][at], None, self.ids[row], int(self.vectors[row] @ block["vectors"][at])

    def negatives(self, block: dict[str, np.ndarray], most: int, low_percent: int, high_percent: int) -> Iterator[tuple[int, int, int, int]]:
        def wanted(at: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            inside = np.zeros(len(low), bool)
            for score in block["scores"][at]:
                if score > np.iinfo(np.int64).min:
                    inside |= (100 * high >= low_percent * score) & (100 * low <= high_percent * score)
            return inside & (self.labels != block["labels"][at])

        for at, rows, scores in self.walk(block["vectors"], block["parents"], wanted):
            other = self.labels[rows] != block["labels"][at]
            rows, scores = rows[other], scores[other]
            for place, score in enumerate(block["scores"][at]):
                if score == np.iinfo(np.int64).min:
                    continue
                inside = (100 * scores >= low_percent * score) & (100 * scores <= high_percent * score)
                for row in _best(scores[inside], rows[inside], most):
                    yield block["ids"][at], place, self.ids[row], int(self.vectors[row] @ block["vectors"][at])


def _visit(dimension: int, find):
    """Run ``find(chunk, block)`` for every block that comes after the rows of its chunk."""
    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        types = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array([f[i] for f in found], t) for i, t in enumerate(types)], names=[c.split()[0] for c in _FOUND.split(", ")]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, chunk = None, [], None
        for batch in batches:
            found: list[tuple] = []
            rows = batch.column("ids").is_null()
            for number in np.unique(batch.column("chunk").to_numpy()):
                of_chunk = pa.array(batch.column("chunk").to_numpy() == number)
                if number != at:
                    at, held, chunk = number, [], None
                own = batch.filter(pc.and_(of_chunk, rows))
                if len(own):
                    held.append((own.column("vec_id").to_numpy(), own.column("label").to_numpy(), matrix(own.column("x"), dimension)))
                blocks = batch.filter(pc.and_(of_chunk, pc.invert(rows)))
                if len(blocks) and held:
                    chunk, held = _Chunk(*(np.concatenate(c) for c in zip(*held))), []
                for i in range(len(blocks) if chunk else 0):
                    block = {n: np.frombuffer(blocks.column(n)[i].as_py(), np.int64) for n in ("ids", "labels", "vectors", "parents", "scores")}
                    size = len(block["ids"])
                    block["vectors"] = block["vectors"].reshape(size, dimension).astype(float)
                    block["scores"] = block["scores"].reshape(size, -1)
                    found += find(chunk, block)
            yield batch_of(found)

    return run


def hard_negatives(
    vectors: DataFrame, is_anchor: F.Column, positives: int = 5, negatives: int = 3, low_percent: int = 50, high_percent: int = 95
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` holds ``vec_id, label, x`` with integer vectors whose squared norms
    stay below 2 ** 53.  For each anchor and each of its best ``positives``, these are the best
    ``negatives`` with a score between the given percentages of the positive's.
    Higher scores come first, then smaller ids.

    Rows without an id or a label take no part, nor do vectors of another length than
    most.  Of several rows with one id only the smallest (label, vector) counts.
    Anchors without positives, and positives without negatives, give no rows.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "hard-negatives")
    usable = vectors.where("vec_id is not null and label is not null").select("vec_id", F.col("label").cast("long").alias("label"), "x")
    usable.groupBy("vec_id").agg(F.min(F.struct("label", "x")).alias("row")).select("vec_id", "row.*").write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    size = common_dimension(rows)
    rows = rows.where(F.size("x") == size)
    chunks = -(-rows.count() // CHUNK_ROWS)
    if not size or not chunks:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    signs = F.aggregate(F.slice("x", 1, SIGNS), F.lit(0), lambda code, c: code * 2 + (c > 0).cast("int"))

    def search(anchors: DataFrame, find) -> DataFrame:
        blocks = anchors.select("vec_id", "label", "x", "positives", signs.alias("signs")).orderBy("signs", "vec_id")
        blocks = blocks.drop("signs").mapInArrow(_blocks(size, positives), _BLOCK)
        visits = blocks.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
        dealt = rows.withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).cast("int"))
        return (
            dealt.unionByName(visits, allowMissingColumns=True)
            .repartitionById(chunks, "chunk")
            .sortWithinPartitions("chunk", F.col("block").isNotNull())
            .mapInArrow(_visit(size, find), _FOUND)
        )

    def best(found: DataFrame, most: int, *of: str) -> DataFrame:
        order = Window.partitionBy(*of).orderBy(F.desc("score"), "other_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    anchors = rows.where(is_anchor)
    near = search(anchors.withColumn("positives", F.lit(None).cast("array<long>")), lambda chunk, block: chunk.positives(block, positives))
    near = best(near, positives, "anchor_id").groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "score", "other_id"))).alias("near"))
    near.write.parquet(f"{folder}/positives")
    near = spark.read.parquet(f"{folder}/positives")
    scored = anchors.join(near.select(F.col("anchor_id").alias("vec_id"), F.col("near.score").alias("positives")), "vec_id")
    far = search(scored, lambda chunk, block: chunk.negatives(block, negatives, low_percent, high_percent))
    positive = F.get("near", F.col("positive"))
    return best(far, negatives, "anchor_id", "positive").join(near, "anchor_id").select(
        "anchor_id", positive["other_id"].alias("positive_id"), "rank", F.col("other_id").alias("negative_id"),
        positive["score"].alias("positive_score"), F.col("score").alias("negative_score"),
    )
