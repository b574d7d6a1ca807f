"""The text pipeline: from raw documents to packed training sequences.

``STAGES`` run in order, each on what the one before has kept and written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelake.llm.near_duplicates import near_duplicates
from invoicelake.llm.packing import pack_documents
from invoicelake.llm.quality_rules import keep_good_documents
from invoicelake.llm.secret_scan import mask_documents
from invoicelake.operators.joins import join_small
from invoicelake.session import new_run_dir, releasing_shuffles, work_root


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or don't read like their language."""
    return keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, that with the smallest id, of each group of near copies."""
    work_root(spark)
    # Ids can be missing or repeated, so every row gets a key of its own.
    rows = docs.select(F.monotonically_increasing_id().alias("key"), F.struct(*docs.columns).alias("document")).checkpoint()
    groups = near_duplicates(rows.select(F.col("key").alias("doc_id"), "document.text"))
    with releasing_shuffles(spark):
        members = groups.select(F.col("doc_id").alias("key"), "component_id").join(rows.select("key", "document.doc_id"), "key").checkpoint()
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    first = members.groupBy("component_id").agg(F.min(order)["key"].alias("first"), F.count("*").alias("n")).where("n > 1")
    dropped = join_small(members, first, "component_id").where("key != first").select("key")
    return join_small(rows, dropped, "key", "left_anti").select("document.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask keys, passwords and other secrets in the texts."""
    return mask_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack the documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, writing each result to the shared checkpoint folder."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
