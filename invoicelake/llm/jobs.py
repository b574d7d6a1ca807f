"""Jobs over a folder of tables: each takes a session and the folder, and returns its result lazily."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelake.llm.byte_bpe import encoding_digests
from invoicelake.llm.near_duplicates import near_duplicates
from invoicelake.llm.packing import packing_summary
from invoicelake.llm.quality_rules import document_quality
from invoicelake.llm.repeated_passages import remove_repeated_passages
from invoicelake.llm.secret_scan import secret_summary
from invoicelake.llm.sharding import shard_documents
from invoicelake.llm.text_search import search_documents
from invoicelake.llm.url_rules import SECTION_RULES, judge_urls
from invoicelake.llm.vectors import integer_vectors
from invoicelake.llm.whitening import whiten

# Every document with an id divisible by this is also a query of the similarity search.
QUERY_STEP = 50


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best BM25 matches among all documents for every fiftieth one."""
    texts = documents(spark, tables_dir)
    queries = texts.where(F.col("doc_id") % QUERY_STEP == 0).select(F.col("doc_id").alias("query_id"), "text")
    return search_documents(texts, queries)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in eight shards."""
    return shard_documents(documents(spark, tables_dir))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold secrets."""
    return secret_summary(documents(spark, tables_dir))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_duplicates(documents(spark, tables_dir), words=3, percent=85)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages the section rules take or leave out."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, SECTION_RULES).select("page_id", "host", "path", "rule", "verdict")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packing_summary(documents(spark, tables_dir))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, perplexity and verdict of every document."""
    return document_quality(documents(spark, tables_dir)).select("doc_id", "features.*", "base_failed", "kept")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level token ids of every document, as digests, with what they decode to."""
    return encoding_digests(documents(spark, tables_dir))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document earlier ones hold already, in passages of 50 bytes, and a digest of the rest."""
    return remove_repeated_passages(documents(spark, tables_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("remaining")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("remaining", 256).alias("kept_sha256"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the 16 directions in which embeddings vary most, scaled to unit variance."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return whiten(integer_vectors(vectors, "embedding", 64, 1_000_000))
