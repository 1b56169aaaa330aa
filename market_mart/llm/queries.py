"""Queries that apply the operators of this package to whole tables.

Each takes (spark, folder of tables) and returns one row per document, page, vector or
finding; the digests they return stand for the texts the operators produce.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from market_mart.llm import byte_pairs, collocations, language, leaks, main_text, near_texts, near_vectors, quality, repeats, shards, site_lines
from market_mart.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"


def rank_path(folder: str | None = None) -> str:
    """The rank file in a folder of tokenizers, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def document_tokens(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    ranks = rank_path(tokenizers)
    docs = read_table(spark, sf_dir, "documents").select("doc_id", byte_pairs.encode(F.col("text"), ranks).alias("ids"))
    return docs.select("doc_id", "ids", byte_pairs.decode(F.col("ids"), ranks).alias("decoded")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents dealt to eight shards whose row counts differ by one at most."""
    placed = shards.assign_shards(read_table(spark, sf_dir, "documents"), shards=8, load_factor=1.0)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def documents_without_site_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that fill a large share of its source's pages."""
    cleaned = site_lines.drop_site_lines(read_table(spark, sf_dir, "documents"))
    return cleaned.select("doc_id", "source", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the item and the share of equal words."""
    return leaks.find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document by a model fitted on the labels of four fifths of the ids."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit(docs.join(labels, "doc_id").where(~held_out), "doc_id", "text", "label")
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document from its text, the language its source declares and its source's other documents."""
    docs = read_table(spark, sf_dir, "documents")
    found = language.identify_documents(docs)
    return found.select("row.doc_id", "language", "confidence", F.col("language").isNotNull().alias("accepted"))


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every web page from its text, the language its markup declares, its address suffix and its host."""
    pages = read_table(spark, sf_dir, "pages")
    declared = F.lower(F.regexp_extract("html", r"""(?i)<html[^>]*\slang\s*=\s*["']?([a-z]+)""", 1))
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/:?#]+)", 1))
    pages = pages.select("page_id", "url", main_text.main_text(F.col("html")).alias("text"), declared.alias("declared"), host.alias("host"))
    names, model = language.fit(pages.withColumn("label", F.when(F.col("declared") != "", F.col("declared"))), "page_id", "text", "label")
    suffix = F.substring_index("host", ".", -1)
    found = language.identify(pages, names, model, F.col("text"), F.col("declared"), suffix, F.col("host"))
    return found.select("row.page_id", "row.url", "language", "confidence")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url", main_text.main_text(F.col("html")).alias("text"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of near-duplicates of every document, named by its smallest id, and whether it is the one to keep."""
    groups = near_texts.near_groups(read_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.col("group").alias("group_id"), (F.col("group") == F.col("doc_id")).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and component of every embedding at a cosine of 0.9 or more, and whether it is the one to keep."""
    found = near_vectors.near_vectors(read_table(spark, sf_dir, "embeddings"))
    return found.select("vec_id", "n_links", F.col("component").alias("component_id"), (F.col("vec_id") == F.col("component")).alias("kept"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes that each document loses because an earlier document holds them too, and a digest of the rest."""
    cut = repeats.without_repeats(read_table(spark, sf_dir, "documents"))
    removed = F.aggregate(F.zip_with("starts", "ends", lambda s, e: e - s), F.lit(0).cast("long"), lambda a, b: a + b)
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of each language whose words occur together far more often than apart."""
    return collocations.collocations(read_table(spark, sf_dir, "documents"))
