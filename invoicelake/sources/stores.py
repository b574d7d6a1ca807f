"""The invoice stores: append-only Parquet logs that several writers may share.

* ``product_log`` -- product upserts, one row per name, writer and batch,
  with the write key ``(order_batch, writer, invoice_seq, pos)`` of the winning line.
* ``invoiceitem_log`` -- one row per accepted invoice line.
* ``quarantine`` -- rejected invoices with their error code.
* ``monthly_log`` -- totals per product and month of line items that were archived.

A run writes its rows under a new attempt, one folder per log, and then lists
the batches it covered in ``commits``.  Line items and rejects lie in a folder
per batch inside it, ``attempt=.../batch_id=...``, so that a batch can be read,
checked or taken away without touching others.  Readers take each writer's newest
committed attempt of a batch, so

* writing a batch again replaces it, also when it has no rows left;
* a run stopped before its commit leaves nothing that readers see;
* writers never replace each other's rows, whatever batch ids they use;
* batches are withdrawn, and months archived, by one commit that names other rows for them.

Each writer's commits are ordered by a number counted in ``commits``, never by
a clock.  One writer name must not be used by two runs at once.

The views ``product`` (each name's price from its newest write key) and
``invoiceitem`` (the current line items) give SQL users the current state.
"Current" is computed: the newest write key wins, not the newest file, so a
replayed old batch cannot bring back an old price.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelake.functions.calendar import BATCH_EPOCH_DATE, batch_day
from invoicelake.operators.aggregates import quantity_by_product
from invoicelake.operators.joins import join_small
from invoicelake.session import listing_in_few_tasks, task_count, work_root

PRODUCTS, ITEMS, REJECTS, MONTHS = "product_log", "invoiceitem_log", "quarantine", "monthly_log"
LOG_COLUMNS = {
    PRODUCTS: "productname STRING, price DOUBLE, order_batch BIGINT, invoice_seq BIGINT, pos INT",
    ITEMS: "id STRING, invoice_seq BIGINT, pos INT, productname STRING, quantity INT",
    REJECTS: "invoice_seq BIGINT, error STRING, body STRING",
    # A month's batch_id is that of its first hour.
    MONTHS: "productname STRING, total_quantity BIGINT, lines BIGINT",
}
# Logs with a folder per batch.  The product log is small and always read whole.
BY_BATCH = (ITEMS, REJECTS)
# A stream's micro-batch is one batch, so this also says how many tasks write it.
FILE_ROWS = 500_000
COMMITS = "commits"
COMMIT_COLUMNS = "store STRING, writer STRING, batch_id BIGINT, number BIGINT, copy INT"


def new_attempt() -> str:
    """The name of one run's writes; the prefix keeps it from being read as a number."""
    return f"run-{uuid.uuid4().hex}"


def write_log(log: str, rows: DataFrame, path: str) -> None:
    """Write rows of ``log`` to a new folder, and to one per batch inside it where the log has those.

    A batch goes to one task and one file, a very large one to a file for every ``FILE_ROWS`` rows.
    """
    if log not in BY_BATCH:
        rows.write.parquet(path)
        return
    keys = [F.col("batch_id")]
    large = rows.groupBy("batch_id").count().where(F.col("count") > FILE_ROWS)
    if not large.isEmpty():
        parts = large.select("batch_id", F.ceil(F.col("count") / FILE_ROWS).alias("parts"))
        rows = join_small(rows, parts, "batch_id", "left")
        dealt_by = ["invoice_seq", "id"] if log == ITEMS else ["invoice_seq"]
        rows = rows.withColumn("parts", F.pmod(F.xxhash64(*dealt_by), F.coalesce("parts", F.lit(1))))
        keys.append(F.col("parts"))
    # Nothing reads these folders before their commit, so files may take their final place as tasks end.
    rows.repartition(task_count(rows.sparkSession), *keys).drop("parts").write.partitionBy("batch_id").option(
        "mapreduce.fileoutputcommitter.algorithm.version", "2"
    ).parquet(path)


def month_of(batch_id: Column) -> Column:
    """The first day of a batch's month."""
    return F.trunc(batch_day(batch_id), "MM")


class InvoiceStores:
    """Product and line-item stores of one namespace, rooted at ``location``."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")

    def create(self) -> "InvoiceStores":
        """Create the namespace, the logs and the views if absent; never touches rows."""
        s = self.spark
        s.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.location}'")
        # An empty file in each log lets the views find its columns.
        for log, columns in LOG_COLUMNS.items():
            folder = f"{self.location}/{log}/attempt=none"
            empty = s.createDataFrame([], f"{columns}, writer STRING, batch_id BIGINT")
            if log in BY_BATCH:
                empty, folder = empty.drop("batch_id"), f"{folder}/batch_id=0"
            empty.write.mode("ignore").parquet(folder)
        s.createDataFrame([], COMMIT_COLUMNS).write.mode("ignore").parquet(f"{self.location}/{COMMITS}/attempt=none")
        # Creating a view lists every folder of its log, even where the view is there already.
        if not s.catalog.tableExists(f"{self.database}.invoiceitem"):
            s.sql(
                f"CREATE VIEW IF NOT EXISTS {self.database}.invoiceitem AS "
                f"SELECT id, productname, quantity, CAST(batch_id AS BIGINT) AS batch_id, writer, invoice_seq, pos FROM {self._current_sql(ITEMS)}"
            )
        if not s.catalog.tableExists(f"{self.database}.product"):
            s.sql(
                f"CREATE VIEW IF NOT EXISTS {self.database}.product AS "
                "SELECT productname, max_by(price, struct(order_batch, writer, invoice_seq, pos)) AS price "
                f"FROM {self._current_sql(PRODUCTS)} GROUP BY productname"
            )
        return self

    def _current_sql(self, log: str) -> str:
        """The rows of ``log`` in each (writer, batch)'s newest committed attempt.

        Spark broadcasts the list of attempts while its measured size allows
        that, and then skips the folders of attempts that are no longer current.
        """
        return (
            f"(SELECT l.* FROM parquet.`{self.location}/{log}` l LEFT SEMI JOIN ("
            "SELECT writer, batch_id, max(struct(number, copy, attempt)).attempt AS attempt "
            f"FROM parquet.`{self.location}/{COMMITS}` WHERE store = '{log}' GROUP BY writer, batch_id"
            ") c ON l.attempt = c.attempt AND l.writer = c.writer AND l.batch_id <=> c.batch_id)"
        )

    # -- writes (append-only) -------------------------------------------------

    def write(self, log: str, rows: DataFrame, writer: str, attempt: str) -> None:
        """Append ``rows`` (the log's columns and ``batch_id``) under ``attempt``, unseen until it is committed."""
        columns = [c.split()[0] for c in LOG_COLUMNS[log].split(", ")]
        rows = rows.select(*columns, F.lit(writer).alias("writer"), "batch_id")
        write_log(log, rows, f"{self.location}/{log}/attempt={attempt}")

    def commit(self, logs: list[str], batches: DataFrame, writer: str, attempt: str) -> None:
        """Make ``attempt`` the current one of ``batches`` (each ``batch_id`` once) in ``logs``, all at once."""
        number = (self.commits().agg(F.max("number")).first()[0] or 0) + 1
        self._write_commits(attempt, batches.select(
            F.explode(F.lit(logs)).alias("store"), F.lit(writer).alias("writer"), "batch_id",
            F.lit(number).cast("long").alias("number"), F.lit(0).alias("copy"),
        ))

    def _write_commits(self, attempt: str, rows: DataFrame) -> None:
        # One file, so that all of a run's batches appear together, in a folder of
        # its own, since Spark's writers may not share one at the same time.
        rows.repartition(1).write.parquet(f"{self.location}/{COMMITS}/attempt={attempt}")

    def compact(self) -> None:
        """Rewrite each log's current rows as one attempt with one file per batch, or few for all where a log has no folders per batch.

        The copy takes the number of the attempt that it copies, so a batch
        written again in the meantime stays ahead of it.
        """
        work_root(self.spark)
        for log in LOG_COLUMNS:
            # A path's files are listed once, here: both uses below see the same commits.
            current = self._current_commits(log)
            attempt = new_attempt()
            write_log(log, self._rows_of(log, current), f"{self.location}/{log}/attempt={attempt}")
            self._write_commits(attempt, current.select(
                "store", "writer", "batch_id", "number", (F.col("copy") + 1).alias("copy")
            ))

    def withdraw(self, batches: Column) -> None:
        """Take all rows of the ``batch_id`` values for which ``batches`` holds back out, whoever wrote them.

        Prices fall back to the writes before them.  One commit takes all out at once, so
        a withdrawal that was stopped has changed nothing and can be repeated.  The files
        stay until ``superseded_attempts`` are cleared.  Archived line items stay in
        their month's totals.
        """
        commits = self.commits()
        number = (commits.agg(F.max("number")).first()[0] or 0) + 1
        written = commits.where(batches & F.col("store").isin(PRODUCTS, ITEMS, REJECTS)).select("store", "writer", "batch_id").distinct()
        self._write_commits(new_attempt(), written.select(
            "*", F.lit(number).cast("long").alias("number"), F.lit(0).alias("copy")
        ))

    def archive(self, before: str) -> None:
        """Move the line items of months before the date ``before`` into one total per product and month.

        Line items without a name stay.  The totals appear and the line items go with one
        commit, so readers find each in one place, and a run that was stopped has moved
        nothing.  Lines that arrive later for an archived month are added to its totals by
        the next run.  An archived batch must not be recorded again.
        """
        work_root(self.spark)
        commits = self.commits()
        old = month_of(F.col("batch_id")) < F.trunc(F.lit(before).cast("date"), "MM")
        current = self._current_commits(ITEMS, commits).where(old)
        items = self._rows_of(ITEMS, current)
        first_hour = (F.datediff(month_of(F.col("batch_id")), F.lit(BATCH_EPOCH_DATE).cast("date")) * 24).cast("long")
        totals = items.where("productname is not null").groupBy("productname", "writer", first_hour.alias("batch_id")).agg(
            F.sum(F.coalesce(F.col("quantity").cast("long"), F.lit(0))).alias("total_quantity"), F.count("*").alias("lines")
        ).checkpoint()
        # One row per writer and month.
        months = totals.select("writer", "batch_id").distinct()
        if months.isEmpty():
            return
        earlier = self._rows_of(MONTHS, self._current_commits(MONTHS, commits)).join(months, ["writer", "batch_id"], "left_semi")
        merged = totals.unionByName(earlier).groupBy("productname", "writer", "batch_id").agg(
            F.sum("total_quantity").alias("total_quantity"), F.sum("lines").alias("lines")
        )
        attempt = new_attempt()
        write_log(MONTHS, merged, f"{self.location}/{MONTHS}/attempt={attempt}")
        write_log(ITEMS, items.where("productname is null"), f"{self.location}/{ITEMS}/attempt={attempt}")
        number = (commits.agg(F.max("number")).first()[0] or 0) + 1
        self._write_commits(attempt, current.select(
            "store", "writer", "batch_id", "number", (F.col("copy") + 1).alias("copy")
        ).unionByName(months.select(
            F.lit(MONTHS).alias("store"), "writer", "batch_id", F.lit(number).cast("long").alias("number"), F.lit(0).alias("copy")
        )))

    # -- reads ------------------------------------------------------------------

    def log(self, log: str) -> DataFrame:
        """Every row ever written to ``log``, with its ``attempt``."""
        schema = f"{LOG_COLUMNS[log]}, writer STRING, batch_id BIGINT, attempt STRING"
        with listing_in_few_tasks(self.spark):
            return self.spark.read.schema(schema).parquet(f"{self.location}/{log}")

    def commits(self) -> DataFrame:
        with listing_in_few_tasks(self.spark):
            return self.spark.read.schema(f"{COMMIT_COLUMNS}, attempt STRING").parquet(f"{self.location}/{COMMITS}")

    def _rows_of(self, log: str, current: DataFrame) -> DataFrame:
        """The rows of ``log`` that the commits ``current`` name."""
        log_rows, c = self.log(log).alias("l"), current.alias("c")
        same_batch = F.col("l.batch_id").eqNullSafe(F.col("c.batch_id"))
        same_attempt = (F.col("l.attempt") == F.col("c.attempt")) & (F.col("l.writer") == F.col("c.writer"))
        return log_rows.join(c, same_attempt & same_batch, "left_semi").drop("attempt")

    def _current_commits(self, log: str, commits: DataFrame | None = None) -> DataFrame:
        newest = F.max(F.struct("number", "copy", "attempt")).alias("_newest")
        grouped = (commits or self.commits()).where(F.col("store") == log).groupBy("store", "writer", "batch_id").agg(newest)
        return grouped.select("store", "writer", "batch_id", "_newest.*")

    def superseded_attempts(self) -> DataFrame:
        """``store, attempt`` of committed attempts that no batch uses any more.

        Their folders may be deleted once no reader that started earlier is running.
        """
        found = None
        for log in LOG_COLUMNS:
            written = self.commits().where(F.col("store") == log).select("store", "attempt").distinct()
            unused = written.join(self._current_commits(log), ["store", "attempt"], "left_anti")
            found = unused if found is None else found.unionByName(unused)
        return found

    def items(self) -> DataFrame:
        """Current line items: ``id, productname, quantity, batch_id, writer, invoice_seq, pos``."""
        with listing_in_few_tasks(self.spark):
            return self.spark.table(f"{self.database}.invoiceitem")

    def products(self) -> DataFrame:
        """``productname, price``: each name's price from its newest write."""
        with listing_in_few_tasks(self.spark):
            return self.spark.table(f"{self.database}.product")

    def rejects(self) -> DataFrame:
        """Current quarantine: ``invoice_seq, error, body, writer, batch_id``."""
        with listing_in_few_tasks(self.spark):
            rows = self.spark.sql(f"SELECT * FROM {self._current_sql(REJECTS)}").drop("attempt")
        return rows.withColumn("batch_id", F.col("batch_id").cast("long"))

    def max_batch_id(self) -> int | None:
        """The largest batch id committed by any writer, or None when there is none."""
        return self.commits().agg(F.max("batch_id")).first()[0]

    def monthly_totals(self) -> DataFrame:
        """``month, productname, total_quantity, lines, archived`` of archived and single line items together."""
        # Both logs are read as of the same commits, so no line is missed or counted twice.
        commits = self.commits()
        single = self._rows_of(ITEMS, self._current_commits(ITEMS, commits)).where("productname is not null").select(
            "productname", F.coalesce(F.col("quantity").cast("long"), F.lit(0)).alias("total_quantity"), F.lit(1).alias("lines"),
            "batch_id", F.lit(False).alias("archived"),
        )
        archived = self._rows_of(MONTHS, self._current_commits(MONTHS, commits)).drop("writer").withColumn("archived", F.lit(True))
        return single.unionByName(archived).groupBy(month_of(F.col("batch_id")).alias("month"), "productname").agg(
            F.sum("total_quantity").alias("total_quantity"), F.sum("lines").alias("lines"), F.max("archived").alias("archived")
        )

    def totals(self) -> DataFrame:
        """``productname, total_quantity, lines`` of all line items ever recorded, archived ones included."""
        if self.commits().where(F.col("store") == MONTHS).isEmpty():
            return quantity_by_product(self.items())
        return self.monthly_totals().groupBy("productname").agg(
            F.sum("total_quantity").alias("total_quantity"), F.sum("lines").alias("lines")
        )

    def state(self) -> DataFrame:
        """``productname, price, total_quantity, lines`` read back from the stores."""
        totals = self.totals()
        return self.products().join(totals, "productname").select("productname", "price", "total_quantity", "lines")

    def row_counts(self) -> DataFrame:
        """``table_name, row_count``: distinct products and stored lines."""
        products = self.products().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("product").alias("table_name"), "row_count"
        )
        items = self.items().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("invoiceitem").alias("table_name"), "row_count"
        )
        return products.unionByName(items)
