"""Landing folders of JSON Lines invoice files, numbered in arrival order.

Files arrive named so that their relative paths sort in arrival order
(``landing/dt=YYYY-MM-DD/hour=HH/...``).  A line's arrival number is its rank
in (relative path, line number) order over all files.  Spark reads a large file
as several blocks in parallel, so numbers are assembled from per-block row
counts: rows are counted per (file, block) in one pass, the blocks get their
offsets, and each row adds its index within its block.  Only the block table
(one row per file block) is ordered globally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from invoicelake import schemas
from invoicelake.operators.joins import join_small
from invoicelake.operators.sequence import exclusive_running_sum
from invoicelake.session import LISTING_TASKS_KEY, listing_in_few_tasks, task_count


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file under ``folder``: text with a fixed one-column schema, split on ``\\n`` only."""
    reader = (
        spark.read.schema(schemas.TEXT_LINE)
        .option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
    )
    with listing_in_few_tasks(spark):
        return reader.text(folder)


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same lines read as a file stream; files are taken oldest first."""
    # The folder is listed again for every micro-batch as long as the stream runs, so this setting stays.
    spark.conf.set(LISTING_TASKS_KEY, str(task_count(spark)))
    reader = (
        spark.readStream.schema(schemas.TEXT_LINE)
        .option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder)


def _root(spark: SparkSession, folder: str) -> str:
    """The folder's absolute path, without scheme and host, however it was spelled."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.makeQualified(path).toUri().getPath().rstrip("/")


def _relative(path_col, root: str):
    """A file's path below ``root``.

    Spark reports file paths as URIs (a space is ``%20``), so the path is
    decoded; ``+`` is protected because URL decoding would turn it into a space.
    """
    local = F.regexp_replace(path_col, "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return F.substring(F.url_decode(F.regexp_replace(local, r"\+", "%2B")), len(root) + 2, 2**31 - 1)


def placed_lines(lines: DataFrame) -> DataFrame:
    """Lines read by ``read_lines`` / ``stream_lines`` with the file and block that they come from.

    Must be applied directly to the file scan, before any shuffle.
    """
    return lines.select(
        F.col("value").alias("body"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )


def number_lines(lines: DataFrame, folder: str, group_of=None) -> DataFrame:
    """Number lines read by ``read_lines`` / ``stream_lines``, or what ``placed_lines`` made of them.

    Returns ``arrival_seq`` (0-based over all files), ``file_name`` (relative
    path), ``line_no`` (0-based within its file) and ``body`` (the line's text
    as it is).  Reads the lines twice, to count and to number them.

    With ``group_of`` (a function from the relative-path column to a group
    key, e.g. the batch of a landing folder) two more columns are added:
    ``group`` and ``group_seq``, the line's rank within its group.  Group
    offsets come from the block table, so this costs no extra pass over the text.
    """
    scanned = lines if "_mid" in lines.columns else placed_lines(lines)
    blocks = scanned.groupBy("_path", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first_mid")
    )
    root = _root(lines.sparkSession, folder)
    blocks = blocks.withColumn("_name", _relative(F.col("_path"), root))
    blocks = exclusive_running_sum(blocks, [F.col("_name"), F.col("_block")], "_n", "_start")
    blocks = blocks.withColumn("_file_start", F.min("_start").over(Window.partitionBy("_path")))
    keep = ["_path", "_name", "_block", "_start", "_file_start", "_first_mid"]
    if group_of is not None:
        blocks = blocks.withColumn("group", group_of(F.col("_name")))
        blocks = blocks.withColumn("_group_start", F.min("_start").over(Window.partitionBy("group")))
        keep += ["group", "_group_start"]
    numbered = join_small(scanned, blocks.select(*keep), ["_path", "_block"])
    offset = F.col("_mid") - F.col("_first_mid")
    out = [
        (F.col("_start") + offset).alias("arrival_seq"),
        F.col("_name").alias("file_name"),
        (F.col("_start") - F.col("_file_start") + offset).cast("int").alias("line_no"),
        "body",
    ]
    if group_of is not None:
        out += ["group", (F.col("_start") - F.col("_group_start") + offset).alias("group_seq")]
    return numbered.select(*out)


def read_invoice_files(spark: SparkSession, folder: str, group_of=None, lines: DataFrame | None = None) -> DataFrame:
    """``arrival_seq, file_name, line_no, body`` for every line under ``folder`` (see ``number_lines``).

    ``lines`` may be the folder's ``placed_lines``, where the caller keeps them.
    """
    return number_lines(read_lines(spark, folder) if lines is None else lines, folder, group_of)


# Reference SQL (DuckDB, over invoice_body): lines numbered in arrival order.
READ_INVOICE_FILES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY file_name, line_no) - 1 AS BIGINT) AS arrival_seq, file_name, line_no, body
FROM invoice_body
"""
