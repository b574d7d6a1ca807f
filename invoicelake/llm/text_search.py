"""Exact BM25 search over sharded inverted indexes with block-max pruning.

Documents are dealt into shards.  A task builds the inverted index of its shard,
with the largest score of every term in every block of documents, and answers all
queries from it.  As in block-max WAND, a query adds up these block maxima first.
The most promising blocks are scored first.  Of the others, those whose bound
doesn't reach the k-th best score so far are skipped with all their postings.  Term weights come
from document counts over the whole corpus, so the shards' best results can be
merged into the exact result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from invoicelake.llm.quality_rules import pack, unpack
from invoicelake.llm.words import bound_batches, find_words, text_bytes
from invoicelake.session import releasing_shuffles, work_root

K1, B = 1.2, 0.75
# Text in a shard; its index takes a few times as much memory.
SHARD_BYTES = 32_000_000
BLOCK = 64
# Queries that share one list of terms when they are sent to the shards.
BLOCK_QUERIES = 2000
# Blocks that are scored first, to set the bound for the others.
FIRST_BLOCKS = 4


def distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``text, term, times`` for each distinct lower-cased word of each text, and each text's number of words."""
    words = find_words(*text_bytes(texts), lower=True)
    lengths = np.diff(words.bounds)
    text = np.repeat(np.arange(len(texts)), lengths)
    order = np.lexsort((words.hashes, text))
    text, term = text[order], words.hashes[order]
    new = np.ones(len(term), bool)
    new[1:] = (text[1:] != text[:-1]) | (term[1:] != term[:-1])
    first = np.flatnonzero(new)
    return text[first], term[first].view(np.int64), np.diff(first, append=len(term)), lengths


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indexes of the ranges, end to end."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


@dataclass
class Index:
    """Postings by term and document, grouped into (term, block) entries with their largest score."""

    docs: np.ndarray
    terms: np.ndarray
    term_entries: np.ndarray
    entry_block: np.ndarray
    entry_max: np.ndarray
    entry_postings: np.ndarray
    posting_doc: np.ndarray
    posting_score: np.ndarray

    @classmethod
    def build(cls, ids: list[int], texts: list[pa.Array], mean_length: float) -> Index:
        parts, before = [], 0
        for batch in texts:
            text, term, times, lengths = distinct_terms(batch)
            score = times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[text] / mean_length))
            parts.append((text + before, term, score))
            before += len(batch)
        text, term, score = (np.concatenate(p) for p in zip(*parts))
        # Documents alike in their rarer words and length lie together, which keeps the block maxima low.
        likeness = np.zeros(before, np.int64)
        np.maximum.at(likeness, text, term)
        docs = np.lexsort((np.bincount(text, minlength=before), likeness))
        place = np.empty(before, np.int64)
        place[docs] = np.arange(before)
        text = place[text]
        order = np.lexsort((text, term))
        text, term, score = text[order], term[order], score[order]
        block = text // BLOCK
        new_term = np.diff(term, prepend=~term[:1]) != 0
        entries = np.flatnonzero(new_term | (np.diff(block, prepend=-1) != 0))
        first = np.flatnonzero(new_term)
        return cls(
            np.array(ids, np.int64)[docs], term[first], np.append(np.searchsorted(entries, first), len(entries)),
            block[entries], np.maximum.reduceat(score, entries) if len(entries) else score, np.append(entries, len(term)), text, score,
        )

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of the ``k`` best documents, ties going to the smaller id."""
        at = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
        known = self.terms[at] == terms if len(self.terms) else np.zeros(len(terms), bool)
        at, weights = at[known], weights[known]
        sizes = self.term_entries[at + 1] - self.term_entries[at]
        entries = _ranges(self.term_entries[at], sizes)
        weight, block = np.repeat(weights, sizes), self.entry_block[entries]
        bounds = np.bincount(block, weight * self.entry_max[entries], minlength=-(-len(self.docs) // BLOCK))
        scores = np.zeros(len(self.docs))
        first = np.zeros(len(bounds), bool)
        first[np.argsort(-bounds)[:FIRST_BLOCKS]] = True
        least = 0.0
        for chosen in (first, ~first):
            # Sums are rounded, so a bound may fall short of its best score by a hair.
            taken = (chosen & (bounds >= least * (1 - 1e-9)))[block]
            start = self.entry_postings[entries[taken]]
            lengths = self.entry_postings[entries[taken] + 1] - start
            postings = _ranges(start, lengths)
            scores += np.bincount(
                self.posting_doc[postings], np.repeat(weight[taken], lengths) * self.posting_score[postings], minlength=len(scores)
            )
            if len(scores) > k:
                least = np.partition(scores, -k)[-k]
        found = np.flatnonzero((scores > 0) & (scores >= least))
        found = found[np.lexsort((self.docs[found], -scores[found]))[:k]]
        return self.docs[found], scores[found]


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of the partition hold each term."""
    terms, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        new, times = np.unique(distinct_terms(batch.column(0))[1], return_counts=True)
        terms, place = np.unique(np.concatenate([terms, new]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts, times]), minlength=len(terms)).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(counts)], names=["term", "documents"])


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text, term, _, _ = distinct_terms(batch.column(1))
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text)), pa.array(term)], names=["query_id", "term"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        raw, bounds = text_bytes(batch.column(0))
        totals = [len(batch), len(find_words(raw, bounds).starts), len(raw)]
        yield pa.RecordBatch.from_arrays([pa.array([n], pa.int64()) for n in totals], names=["documents", "words", "bytes"])


def _pack_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for the queries of a partition, which holds each of their terms with its weight once.

    A query's terms are places in the list of terms, each as its distance from the one before.
    """
    held = [batch for batch in batches if len(batch)]
    if not held:
        return
    queries = pa.Table.from_batches(held).combine_chunks()
    sizes = pc.list_value_length(queries["term"]).to_numpy()
    terms, first, place = np.unique(pc.list_flatten(queries["term"]).to_numpy(), return_index=True, return_inverse=True)
    steps = np.diff(place, prepend=0)
    starts = np.cumsum(sizes) - sizes
    steps[starts] = place[starts]
    weights = pc.list_flatten(queries["weight"]).to_numpy()[first]
    parts = [queries["query_id"].to_numpy(), sizes.astype(np.int32), np.diff(terms, prepend=0), weights, steps.astype(np.int32)]
    yield pa.RecordBatch.from_arrays([pa.array([[pack(np.ascontiguousarray(p)) for p in parts]], pa.list_(pa.binary()))], names=["packed"])


def _unpack_queries(packed: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's id with its terms and their weights."""
    ids, sizes, gaps, weights, steps = (unpack(p, t) for p, t in zip(packed, (np.int64, np.int32, np.int64, np.float64, np.int32)))
    terms = np.cumsum(gaps)
    for query, own in zip(ids.tolist(), np.split(steps, np.cumsum(sizes)[:-1])):
        place = np.cumsum(own)
        yield query, terms[place], weights[place]


def _answer(mean_length: float, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, ids, texts, index = None, [], [], None
        for batch in batches:
            results: list[tuple[int, np.ndarray, np.ndarray]] = []
            shards, kinds = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            cuts = np.flatnonzero((np.diff(shards) != 0) | (np.diff(kinds) != 0)) + 1
            for first, last in zip([0, *cuts], [*cuts, len(batch)]):
                part = batch.slice(first, last - first)
                if shards[first] != shard:
                    shard, ids, texts, index = shards[first], [], [], None
                if kinds[first] == 0:
                    ids += part.column(2).to_pylist()
                    texts.append(part.column(3))
                    continue
                if index is None and ids:
                    index, texts = Index.build(ids, texts, mean_length), []
                if index:
                    for packed in part.column(4).to_pylist():
                        results += [(query, *index.search(terms, weights, k)) for query, terms, weights in _unpack_queries(packed)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([q for q, docs, _ in results for _ in docs], pa.int64()),
                    pa.array(np.concatenate([np.zeros(0, np.int64), *(docs for _, docs, _ in results)])),
                    pa.array(np.concatenate([np.zeros(0), *(scores for *_, scores in results)])),
                ],
                names=["query_id", "doc_id", "score"],
            )

    return run


def search_documents(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, doc_id, score, rank``: the ``k`` documents with the best BM25 score for each query.

    ``queries`` has ``query_id`` and ``text``; each distinct word of the whole text is a
    term.  Documents that share no word with a query are no result, so null and empty
    texts neither find nor are found.  Ties go to the smaller id.  Rows without an id
    are left out.  Repeated rows are results of their own.
    """
    spark = documents.sparkSession
    bound_batches(spark)
    work_root(spark)
    documents, queries = documents.where("doc_id is not null"), queries.where("query_id is not null")
    texts = documents.select("text")
    total = texts.mapInArrow(_count_words, "documents long, words long, bytes long").agg(
        F.sum("documents"), F.sum("words"), F.sum("bytes")
    ).first()
    number, mean_length = total[0] or 0, max(1.0, (total[1] or 0) / max(total[0] or 0, 1))
    shards = 1 + (total[2] or 0) // SHARD_BYTES

    held = texts.mapInArrow(_count_documents, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("n"))
    weight = F.log1p((F.lit(number) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    with releasing_shuffles(spark):
        weighted = (
            queries.select("query_id", "text").mapInArrow(_query_terms, "query_id long, term long").distinct()
            .join(held, "term")
            .groupBy("query_id")
            .agg(F.sort_array(F.collect_list(F.struct("term", weight.alias("weight")))).alias("terms"))
            .select("query_id", "terms.term", "terms.weight")
            .checkpoint()
        )
        blocks = 1 + weighted.count() // BLOCK_QUERIES
        packed = weighted.repartition(blocks, "query_id").mapInArrow(_pack_queries, "packed array<binary>").withColumn(
            "size", F.aggregate("packed", F.lit(0).cast("long"), lambda total, part: total + F.length(part))
        ).checkpoint()
    dealt = documents.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("shard"), F.lit(0).alias("kind"), F.col("doc_id").alias("id"), "text",
        F.lit(None).cast("array<binary>").alias("packed"),
    )
    # Every shard gets a copy of the queries.  They come in rounds whose copies together
    # take about the room of the documents, and a round's shuffle files go with it.
    copied = shards * (packed.agg(F.sum("size")).first()[0] or 0)
    rounds = min(blocks, 1 + copied // max(1, total[2] or 0))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    found = []
    for turn in range(rounds):
        asked = packed.where(F.pmod(F.xxhash64("packed"), F.lit(rounds)) == turn).select(
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"), F.lit(1).alias("kind"),
            F.lit(None).cast("long").alias("id"), F.lit(None).cast("string").alias("text"), "packed",
        )
        best = (
            dealt.unionByName(asked)
            .repartition(shards, "shard")
            .sortWithinPartitions("shard", "kind")
            .mapInArrow(_answer(mean_length, k), "query_id long, doc_id long, score double")
        )
        with releasing_shuffles(spark):
            found.append(best.withColumn("rank", rank).where(F.col("rank") <= k).checkpoint())
    return reduce(DataFrame.unionByName, found)
