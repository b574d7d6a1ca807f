"""Session defaults and the shared work folder for jobs that write."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
LISTING_TASKS_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def local_session(app_name: str = "invoicelake", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the library is tuned for.

    On a cluster, build the session with the cluster's own settings instead;
    the library only relies on AQE being on, UTC session time and a shared
    ``spark.checkpoint.dir``.
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        # One machine lists partition folders faster itself than through a
        # Spark job of one task per folder; clusters keep the default.
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "100000")
        # Spark removes the checkpoint files of this application once unused.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder this application may write its stores and checkpoints to.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
    without one gets a fresh folder of its own, which is then also set as the
    checkpoint directory so that ``DataFrame.checkpoint()`` works.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors before running jobs that write"
            )
        root = tempfile.mkdtemp(prefix="invoicelake-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the work root for one run of a job."""
    path = f"{work_root(spark)}/invoicelake/{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def releasing_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete the shuffle files of every query that runs inside as soon as it ends.

    For steps that write their result: nothing reads those files again, but Spark
    would keep them until it collects the garbage of its plans.
    """
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


@contextmanager
def stored(rows: DataFrame) -> Iterator[DataFrame]:
    """``rows`` as files in a new folder, for steps that read them several times; the folder is deleted at the end.

    What is read inside must also be used up inside.
    """
    spark = rows.sparkSession
    path = new_run_dir(spark, "stored")
    try:
        with releasing_shuffles(spark):
            rows.write.parquet(f"{path}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{path}/rows")
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def listing_in_few_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """List the folders of tables that are opened inside in ``task_count`` tasks.

    Spark would start a task for each folder, which takes far longer than to list it.
    """
    return _setting(spark, LISTING_TASKS_KEY, str(task_count(spark)))


def new_namespace_name(label: str) -> str:
    """A catalog database name that no earlier run has used."""
    safe = "".join(c if c.isalnum() else "_" for c in label)
    return f"{safe}_{uuid.uuid4().hex[:12]}"


def task_count(spark: SparkSession) -> int:
    """Partitions for a shuffle the library sizes itself: the session's ``spark.sql.shuffle.partitions``.

    Registered cores don't count, since a cluster may add executors later.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
