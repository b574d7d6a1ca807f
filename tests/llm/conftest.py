import pytest
from pyspark.sql import Row

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from texts, or from (doc_id, text, lang) rows; made up for the tests."""

    def make(rows, extra=()):
        full = []
        for i, row in enumerate(rows):
            doc_id, text, lang = row if isinstance(row, tuple) else (i, row, "en")
            full.append(Row(doc_id, text, lang, "made up", len(text) if text is not None else None))
        frame = spark.createDataFrame(full, DOCUMENTS).repartition(3)
        for name in extra:
            frame = frame.withColumn(name, frame["source"])
        return frame

    return make


# Null, empty and blank texts, odd white space, control characters and characters beyond ASCII; made up.
ODD_TEXTS = [None, "", " ", "\n\t\x0b", "a", "É\u00a0É x\x0cy", "one\x00two", "😀 text 😀", "x" * 70_000, "a b " * 20_000, "word.", "It's, 's !'s"]


@pytest.fixture(scope="session")
def odd_texts():
    return ODD_TEXTS
