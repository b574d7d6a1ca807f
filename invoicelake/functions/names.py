"""Normal form of product names, used to find names that only look alike."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normal_form(name: str) -> str:
    """NFC, then the Unicode default lower-case mapping, then white space trimmed and collapsed."""
    return " ".join(unicodedata.normalize("NFC", name).lower().split())


def _normal_name_udf():
    # Defined inside a function so that it is shipped to Python workers by
    # value and does not need this package installed there.
    def normalise(names):
        import unicodedata as ud

        return names.map(lambda s: None if s is None else " ".join(ud.normalize("NFC", s).lower().split()))

    return F.pandas_udf(normalise, T.StringType())


def normal_name(names: Column) -> Column:
    """Vectorised ``normal_form`` (Spark has no built-in Unicode normalisation)."""
    return _normal_name_udf()(names)
