"""Global numbering in a sort order without funnelling rows through one task.

``Window.orderBy`` without a partition moves every row to a single task.  Here
the rows are range-partitioned on the sort key, numbered inside each partition,
and shifted by the row counts of the partitions before them.  The partition
numbers are frozen with a reliable checkpoint, so recomputing a lost partition
cannot renumber it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from invoicelake.session import task_count, work_root

_PID = "_seq_pid"
_IDX = "_seq_idx"


def with_row_number(df: DataFrame, order: list[Column], name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order`` over the whole frame.

    ``order`` must be a total order (ties broken) for the numbering to be
    reproducible.
    """
    spark = df.sparkSession
    work_root(spark)
    n = partitions or task_count(spark)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    # monotonically_increasing_id is (partition << 33) + row index in the partition.
    staged = ranged.select(
        "*",
        F.spark_partition_id().alias(_PID),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias(_IDX),
    ).checkpoint(eager=True)
    counts = staged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a tiny frame, safe to number in one task and broadcast.
    offsets = counts.select(
        _PID,
        F.coalesce(
            F.sum("_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    return (
        staged.join(F.broadcast(offsets), _PID)
        .withColumn(name, F.col("_off") + F.col(_IDX) + F.lit(1))
        .drop(_PID, _IDX, "_off")
    )


def exclusive_running_sum(df: DataFrame, order: list[Column], value: str, name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows before this one in ``order``."""
    spark = df.sparkSession
    work_root(spark)
    n = partitions or task_count(spark)
    ranged = df.repartitionByRange(n, *order).withColumn(_PID, F.spark_partition_id()).checkpoint(eager=True)
    # Rows of one partition are already together; the window only orders them.
    local = Window.partitionBy(_PID).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    with_local = ranged.withColumn("_local", F.coalesce(F.sum(value).over(local), F.lit(0)))
    totals = ranged.groupBy(_PID).agg(F.sum(value).alias("_t"))
    offsets = totals.select(
        _PID,
        F.coalesce(
            F.sum("_t").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    return (
        with_local.join(F.broadcast(offsets), _PID)
        .withColumn(name, (F.col("_off") + F.col("_local")).cast("long"))
        .drop(_PID, "_local", "_off")
    )


def with_previous(df: DataFrame, key: str, order: list[str], value: str, name: str, block: int = 1 << 16) -> DataFrame:
    """Add ``name``: ``value`` of the previous row with the same ``key`` in ``order`` (null for the first).

    A per-key window would hold all of a key's rows in one task.  Here a group
    is a key's rows with one value of ``order[0]`` and one block of ``block``
    values of the number ``order[1]``, so a key holding a third of all rows is
    spread over many tasks.  Each group takes its lag locally, and its first row
    takes the last value of the key's group before it, found on one row per group.
    """
    # Structs compare nulls as equal, so rows with null keys find their group too.
    group = F.struct(key, order[0], F.floor(F.col(order[1]) / F.lit(block)).alias("block"))
    grouped = df.withColumn("_group", group)
    local = Window.partitionBy("_group").orderBy(*order[1:])
    with_local = grouped.withColumn("_local_prev", F.lag(value).over(local)).withColumn(
        "_first", F.row_number().over(local) == F.lit(1)
    )
    lasts = grouped.groupBy("_group").agg(F.max_by(value, F.struct(*order)).alias("_last"))
    carried = lasts.select(
        "_group", F.lag("_last").over(Window.partitionBy(f"_group.{key}").orderBy("_group")).alias("_carry")
    )
    return (
        with_local.join(carried, "_group", "left")
        .withColumn(name, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_local_prev")))
        .drop("_group", "_local_prev", "_first", "_carry")
    )
