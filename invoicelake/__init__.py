"""Invoice analytics on Spark.

Invoices arrive as JSON text lines or as typed nested records.  Each accepted
invoice upserts the product catalogue by exact product name (last write wins)
and appends one line item per invoice line.  The library reports quantities
bought per product, the most-bought product, price history and data-quality
findings, in batch and in Structured Streaming, using DataFrames and Spark SQL
over Parquet.

Subpackages:

* ``sources``   -- reading tables and landing folders, the Parquet stores.
* ``functions`` -- column expressions: JSON codec, validation, ids, calendar.
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- end-to-end pipelines composed from the operators.
* ``streaming`` -- the same pipelines as Structured Streaming queries.
* ``jobs``      -- one runnable job per report, reading a folder of tables.
"""

__all__ = ["jobs"]
