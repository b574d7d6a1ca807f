"""Embedding vectors as exact integers, and Arrow batches of them as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def integer_vectors(vectors: DataFrame, column: str, scale: int, offset: int = 0) -> DataFrame:
    """``vectors`` with ``x``, each component c as floor(scale * c) + offset.

    Rows whose vector is null or holds a null or non-finite component are left out.
    """
    def usable(c: Column) -> Column:
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))

    x = F.transform(column, lambda c: F.floor(c.cast("double") * scale).cast("long") + offset)
    return vectors.where(F.col(column).isNotNull() & F.forall(column, usable)).withColumn("x", x)


def matrix(column: pa.Array, dimension: int) -> np.ndarray:
    """A column of vectors, none of them null and all of ``dimension``, with one row each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), dimension)


def common_dimension(vectors: DataFrame) -> int:
    """The length that most vectors in ``x`` have, the larger one in a tie; 0 when there are none."""
    lengths = vectors.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    most = lengths.first()
    return most.length if most else 0
