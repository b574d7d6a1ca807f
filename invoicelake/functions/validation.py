"""Validation of typed invoices: the faults that stop an invoice being recorded."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from invoicelake.functions import errors


def _any(items: Column, predicate) -> Column:
    return F.coalesce(F.exists(items, predicate), F.lit(False))


def has_null_item(items: Column) -> Column:
    return _any(items, lambda x: x.isNull())


def has_missing_product(items: Column) -> Column:
    return _any(items, lambda x: x.isNotNull() & x["productJSON"].isNull())


def has_missing_name(items: Column) -> Column:
    def bad(x):
        name = x["productJSON"]["name"]
        return x["productJSON"].isNotNull() & (name.isNull() | (name == F.lit("")))

    return _any(items, bad)


def typed_error(items: Column) -> Column:
    """The first fault of a typed invoice, or null when it can be recorded.

    A null ``items`` is ``null_items``; an empty list is fine.  A name made of
    spaces is not empty.  Null prices and quantities are allowed (they default
    to 0.0 and 0 when recorded).
    """
    return (
        F.when(items.isNull(), F.lit(errors.NULL_ITEMS))
        .when(has_null_item(items), F.lit(errors.NULL_ITEM))
        .when(has_missing_product(items), F.lit(errors.MISSING_PRODUCT))
        .when(has_missing_name(items), F.lit(errors.MISSING_NAME))
    )


def fill_item_defaults(items: Column) -> Column:
    """Items with a null price as 0.0 and a null quantity as 0, names untouched."""
    return F.transform(
        items,
        lambda x: F.struct(
            F.struct(
                x["productJSON"]["name"].alias("name"),
                F.coalesce(x["productJSON"]["price"], F.lit(0.0)).alias("price"),
            ).alias("productJSON"),
            F.coalesce(x["quantity"], F.lit(0)).alias("quantity"),
        ),
    )
