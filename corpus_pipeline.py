"""Cleans the table of documents for training, stage by stage.

Each stage reads what its predecessor kept, as Parquet, and returns the columns of
documents; the last one returns the tokens.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from market_mart.llm import byte_pairs, language, leaks, near_texts, queries, site_lines
from market_mart.llm.staging import save, small_side
from market_mart.sources.tables import read_table

# Executors keep the buffers in which texts travel to Python from stage to stage, so the batches are
# small: a thousand texts or a few megabytes.
BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000", "spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """The stage, setting the session's limits on Arrow batches first, also when it runs by itself."""

    @wraps(stage)
    def limited(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        for name, value in BATCHES.items():
            spark.conf.set(name, value)
        return stage(spark, docs, sf_dir)

    return limited


@in_small_batches
def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; null texts and texts without letters go."""
    return language.identify_documents(docs).where("language is not null").select("row.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that fill a large share of their source's pages.

    Null texts stay null, and documents without a source count as one source.
    """
    return site_lines.drop_site_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


@in_small_batches
def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Rows with the same id and text are one document, rows with the same id and different
    texts are several. Of documents without an id, only rows with the same text are copies.
    """
    row_key = F.xxhash64("doc_id", "text")
    keys = save(docs.select(row_key.alias("key"), "doc_id"), "near-keys")
    repeated = small_side(save(keys.groupBy("key").count().where("count > 1").select(F.col("key").alias("again")), "near-repeated"))
    if not repeated.isEmpty():
        again = F.xxhash64(docs["doc_id"], docs["text"]) == repeated["again"]
        once = docs.join(repeated, again, "left_semi").dropDuplicates(["doc_id", "text"])
        docs = save(docs.join(repeated, again, "left_anti").unionByName(once), "near-once")
    named = docs.where("doc_id is not null").select(row_key.alias("key"), "text")
    members = save(near_texts.near_groups(named, "key").join(keys.distinct(), "key"), "near-members")
    first = members.groupBy("group").agg(F.min(F.struct("doc_id", "key")).alias("first"), F.count("*").alias("n")).where("n > 1")
    first = small_side(save(first.select("group", F.col("first.key").alias("kept")), "near-first"))
    extra = members.join(first, "group").where("key <> kept").select(F.col("key").alias("extra"))
    extra = small_side(save(extra, "near-extra"))
    return docs.join(extra, F.xxhash64(docs["doc_id"], docs["text"]) == extra["extra"], "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text holds no passage of the benchmark; null texts hold none."""
    return leaks.drop_leaking_texts(docs, read_table(spark, sf_dir, "benchmark"))


@in_small_batches
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text; a null text has none."""
    ranks = queries.rank_path()
    tokens = docs.select("doc_id", "text", byte_pairs.encode(F.col("text"), ranks).alias("ids"))
    exact = byte_pairs.decode(F.col("ids"), ranks) == F.encode(F.coalesce("text", F.lit("")), "utf-8")
    return tokens.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), exact.alias("exact"))


STAGES = [
    ("language identification", keep_known_languages),
    ("site line dedup", drop_boilerplate),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents, each written before the next begins."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
