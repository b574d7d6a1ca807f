"""Joins whose broadcast side is counted before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a side may hold and still be broadcast to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only when it is proven small.

    ``small`` is checkpointed (so it is computed once) and counted; beyond
    ``row_limit`` rows the join is left to Spark's shuffle join.  ``how`` must
    keep ``big`` as the streamed side (inner, left, left_semi, left_anti).
    """
    small = small.checkpoint(eager=True)
    if small.count() <= row_limit:
        small = F.broadcast(small)
    return big.join(small, on, how)
