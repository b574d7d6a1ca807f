"""The most-bought product of every period between two days.

Each product's daily totals become running sums, whose differences are its
totals in all periods at once.  A task compares its products period by period
and returns one winner for each, so what Spark merges afterwards depends on the
length of the calendar and not on the number of products or sales.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoicelake.functions.calendar import BATCH_EPOCH_DATE

_WINNERS = "first_day int, last_day int, productname string, total_quantity long"


def _winners(first: int, days: int):
    """The best of the task's products, which come in the order of their names, in each period."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((days, days), np.int64)
        winner = np.full((days, days), -1)
        names: list[str] = []
        for batch in batches:
            for name, sales in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums, sold = np.zeros(days + 1, np.int64), np.zeros(days + 1, np.int64)
                for sale in sales:
                    sums[sale["day"] - first + 1], sold[sale["day"] - first + 1] = sale["quantity"], 1
                sums, sold = np.cumsum(sums), np.cumsum(sold)
                totals = sums[None, 1:] - sums[:-1, None]
                # Days in reverse order have no more sales than none.
                wins = (sold[None, 1:] > sold[:-1, None]) & ((winner < 0) | (totals > best))
                if wins.any():
                    best[wins], winner[wins] = totals[wins], len(names)
                    names.append(name)
        starts, ends = np.nonzero(winner >= 0)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(starts + first, pa.int32()), pa.array(ends + first, pa.int32()),
                pa.array(names, pa.string()).take(pa.array(winner[starts, ends])), pa.array(best[starts, ends]),
            ],
            names=[c.split()[0] for c in _WINNERS.split(", ")],
        )

    return run


def most_bought_by_period(items: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``first_day, last_day, productname, price, total_quantity`` of each period's most-bought product.

    Periods run from any day to the same or any later day between the first and
    the last day with a sale.  Ties go to the smallest name.  A period without
    sales, or whose winner the catalogue lacks, gives no row.
    """
    day = F.floor(F.col("batch_id") / F.lit(24)).cast("int")
    daily = items.where("productname is not null").groupBy("productname", day.alias("day")).agg(
        F.coalesce(F.sum(F.col("quantity").cast("long")), F.lit(0)).alias("quantity")
    )
    first, last = items.where("productname is not null").agg(F.min(day), F.max(day)).first()
    days = last - first + 1 if first is not None else 0
    sales = daily.groupBy("productname").agg(F.collect_list(F.struct("day", "quantity")).alias("sales"))
    # Grouping has put each product into one task; the order lets the smallest name win a tie.
    found = sales.sortWithinPartitions("productname").mapInArrow(_winners(first or 0, days), _WINNERS)
    order = F.struct((-F.col("total_quantity")).alias("less"), "productname", "total_quantity")
    best = found.groupBy("first_day", "last_day").agg(F.min(order).alias("best"))

    def date(name: str) -> F.Column:
        return F.date_add(F.lit(BATCH_EPOCH_DATE).cast("date"), F.col(name)).alias(name)

    winners = best.select(date("first_day"), date("last_day"), "best.productname", "best.total_quantity")
    return winners.join(catalogue.select("productname", "price"), "productname").select(
        "first_day", "last_day", "productname", "price", "total_quantity"
    )
