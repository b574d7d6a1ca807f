"""Line ids: UUID text that depends only on where the line was written."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_id(batch_id: Column, invoice_seq: Column, pos: Column, writer: str | None = None) -> Column:
    """A name-based (version 3 layout) UUID from ``batch_id:invoice_seq:pos``, led by ``writer`` if given.

    Re-running a batch, or splitting its input differently, gives the same ids;
    two lines differ in at least one of the values, so their ids differ
    (up to an MD5 collision).
    """
    names = [] if writer is None else [F.lit(writer)]
    h = F.md5(F.concat_ws(":", *names, batch_id.cast("string"), invoice_seq.cast("string"), pos.cast("string")))
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"),
        F.substring(h, 9, 4), F.lit("-3"),
        F.substring(h, 14, 3), F.lit("-"),
        variant, F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12),
    )


def random_line_id() -> Column:
    """A random UUID per line, for callers who do not need reproducible ids."""
    return F.expr("uuid()")
