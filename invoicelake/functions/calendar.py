"""Batch numbering: a batch is an hour, counted from 2026-01-01T00:00Z."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Start of batch 0 (UTC) and the length of one batch.
BATCH_EPOCH_DATE = "2026-01-01"
BATCH_EPOCH_MICROS = 1_767_225_600_000_000
MICROS_PER_HOUR = 3_600_000_000


def batch_day(batch_id: Column) -> Column:
    """The UTC date of a batch: the epoch date plus floor(batch_id / 24) days."""
    days = F.floor(batch_id / F.lit(24)).cast("int")
    return F.date_add(F.lit(BATCH_EPOCH_DATE).cast("date"), days)


def receipt_hour(ts: Column) -> Column:
    """Whole hours from the batch epoch to ``ts``, rounded down."""
    micros = F.unix_micros(ts) - F.lit(BATCH_EPOCH_MICROS)
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_HOUR))) / F.lit(MICROS_PER_HOUR)).cast("long")


def utc_day(ts: Column) -> Column:
    """The UTC date of ``ts``, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(ts) / F.lit(86_400)).cast("int"))


def batch_from_landing_path(path: Column) -> Column:
    """The batch of a landing file from its ``dt=YYYY-MM-DD/hour=HH`` folders; null outside such folders."""
    day = F.regexp_extract(path, r"dt=(\d{4}-\d{2}-\d{2})", 1).try_cast("date")
    hour = F.regexp_extract(path, r"hour=(\d{1,2})", 1).try_cast("long")
    days = F.datediff(day, F.lit(BATCH_EPOCH_DATE).cast("date")).cast("long")
    return days * F.lit(24) + hour
