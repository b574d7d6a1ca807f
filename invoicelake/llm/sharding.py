"""Spreading records over weighted shards by rendezvous hashing of their keys.

Every shard draws a score from the hash of the record's key and its own number,
and the highest score wins.  A key's scores don't depend on the other shards, so
a new shard takes records only into itself and a removed one gives up only its own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from invoicelake.session import work_root


def shard_of(key: Column, weights: list[float]) -> Column:
    """The shard, 0 to ``len(weights) - 1``, that ``key`` belongs to.

    A shard receives keys in proportion to its weight.  Equal keys share a shard,
    and so do all null keys.
    """
    if not weights or any(not weight > 0 or math.isinf(weight) for weight in weights):
        raise ValueError("every shard needs a positive weight")

    def score(shard: int, weight: float) -> Column:
        # The hash as a fraction between 0 and 1, both excluded.
        drawn = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12) + F.lit(0.5)) / F.lit(float(2**52))
        return F.struct((-F.lit(float(weight)) / F.ln(drawn)).alias("score"), F.lit(shard).alias("shard"))

    return F.array_max(F.array(*[score(s, w) for s, w in enumerate(weights)]))["shard"]


def with_slots(sharded: DataFrame, order: str) -> DataFrame:
    """Add ``slot``: a gapless number from 0 within each ``shard``.

    Rows are numbered inside each partition and shifted by the counts of the
    partitions before it, so that no shard passes through one task.  The rows are
    written to the checkpoint folder first, which fixes their partitions.
    """
    work_root(sharded.sparkSession)
    placed = sharded.withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = placed.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "shard", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift")
    )
    within = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(order))
    return (
        placed.withColumn("_row", within)
        .join(shifts, ["shard", "_part"])
        .withColumn("slot", F.col("_shift") + F.col("_row") - 1)
        .drop("_part", "_row", "_shift")
    )


def shard_documents(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Each document's shard, its slot there, and the shard it would have if one more were added.

    ``size`` is the text's UTF-8 bytes plus one, and ``text_crc32`` their checksum;
    a null text counts as an empty one.  Repeated rows share a shard and have slots
    of their own.
    """
    text = F.coalesce("text", F.lit(""))
    sharded = documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), [1.0] * shards).alias("shard"),
        shard_of(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"),
    )
    return with_slots(sharded, "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
