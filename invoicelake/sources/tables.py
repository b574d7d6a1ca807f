"""Read the input tables with fixed schemas (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from invoicelake import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the invoice tables, read from ``<tables_dir>/<name>.parquet``."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def invoice_body(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "invoice_body")


def invoice_doc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "invoice_doc")


def invoice_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "invoice_item")


def product_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_write")


def catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalogue")


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``<name>.parquet``, one file or a folder of part files, read as a file stream."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern the path may name a file, which a stream's plain path may not.
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parque[t]")


# Reference SQL (DuckDB, over the input tables) for the plain scans.
SCAN_INVOICE_ITEMS_SQL = "SELECT id, productname, quantity, batch_id FROM invoice_item"
SCAN_CATALOGUE_SQL = "SELECT productname, price FROM catalogue"
