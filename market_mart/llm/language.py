"""Language identification by Bayesian fusion of text, declared language, address suffix and host.

The text counts through a character-trigram model. What a page declares counts with a
fixed reliability. Hosts get a prior from the languages of their pages, smoothed towards
the prior of their address suffix, which is smoothed towards that of the whole table.
"""

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from market_mart.llm.batches import row_values
from market_mart.llm.staging import save, small_side

TRIGRAMS = 1 << 15
TRAINING_DOCS = 20_000
MAX_LANGUAGES = 64
DECLARED_RELIABILITY = 0.9
PRIOR_PAGES = 20.0
# Neighbouring trigrams overlap, so each counts a third.
TEXT_WEIGHT = 1 / 3
MIN_CONFIDENCE = 0.5


def trigrams(text: str) -> np.ndarray:
    """Bucket of every character trigram that holds a letter pair or a word edge; none without letters."""
    text = text.lower()
    if not any(map(str.isalpha, text)):
        return np.zeros(0, np.int64)
    code = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    mixed = (code[:-2] * np.uint64(0x9E3779B1) + code[1:-1]) * np.uint64(0x85EBCA77) + code[2:]
    return ((mixed * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(49)).astype(np.int64)


def main_subtag(tag: Column) -> Column:
    """The language of a tag such as en-GB, in lower case; null without letters."""
    return F.nullif(F.regexp_extract(F.lower(tag), "^[a-z]+", 0), F.lit(""))


def fit(labelled: DataFrame, key: str, text: str, language: str, max_docs: int = TRAINING_DOCS) -> tuple[list[str], np.ndarray]:
    """Languages and log-probabilities per trigram bucket, from about ``max_docs`` labelled rows at most.

    The ``MAX_LANGUAGES`` most frequent labels are told apart, which bounds the model, and of
    them those with text in the sample. It is drawn for each label by itself, so rare ones get their share.
    """
    counts = labelled.where(F.col(language).isNotNull()).groupBy(F.col(language).alias("language")).count()
    top = counts.orderBy(F.desc("count"), "language").limit(MAX_LANGUAGES).toPandas()
    names = sorted(top["language"])
    # Labels with fewer rows than an even share leave the rest of theirs to the others.
    left, shares = max_docs, {}
    for number, (name, rows) in enumerate(sorted(zip(top["language"], map(int, top["count"])), key=lambda x: x[1])):
        taken = min(rows, left // (len(names) - number))
        left, shares[name] = left - taken, taken / rows

    def count(batches):
        for batch in batches:
            for name, texts in batch.groupby("language")["text"]:
                n = sum((np.bincount(trigrams(t), minlength=TRIGRAMS) for t in texts if t), np.zeros(TRIGRAMS, np.int64))
                at = np.flatnonzero(n)
                yield pd.DataFrame({"language": name, "bucket": at, "n": n[at]})

    limit = F.create_map(*[F.lit(x) for name in names for x in (name, shares[name])])[F.col(language)] if names else F.lit(0.0)
    sample = labelled.where(F.pmod(F.xxhash64(key), F.lit(1_000_000_000)) < limit * 1_000_000_000)
    found = (
        sample.select(F.col(language).alias("language"), F.col(text).alias("text"))
        .where(F.col("language").isin(names))
        .mapInPandas(count, "language string, bucket int, n long")
        .groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    names = sorted(set(found["language"]))
    table = np.full((TRIGRAMS, len(names)), 0.5)
    table[found["bucket"].to_numpy(int), [names.index(x) for x in found["language"]]] += found["n"]
    return names, np.log(table / table.sum(0, keepdims=True)).astype(np.float32)


def text_evidence(text: Column, model: np.ndarray) -> Column:
    """Log-likelihood of a text per language (array), null for texts without letters."""

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def evidence(texts: pa.Array) -> pa.Array:
        rows = (trigrams(t or "") for t in row_values(texts))
        return pa.array(
            [(model[r].sum(0, dtype=float) * TEXT_WEIGHT).tolist() if len(r) else None for r in rows], pa.list_(pa.float64())
        )

    return evidence(text)


def posterior(log_weights: Column) -> Column:
    """Normalised probabilities of an array of log-weights."""
    scaled = F.transform(log_weights, lambda x: F.exp(x - F.array_max(log_weights)))
    return F.transform(scaled, lambda x: x / F.aggregate(scaled, F.lit(0.0), lambda a, b: a + b))


def host_priors(evidence: DataFrame, n_languages: int) -> DataFrame:
    """Log prior per (``suffix``, ``host``) from the summed posteriors of its pages' texts."""
    sums = [F.sum(F.get("p", F.lit(i))).alias(f"l{i}") for i in range(n_languages)]
    hosts = save(evidence.where("p is not null").groupBy("suffix", "host").agg(*sums), "language-hosts")
    names = [f"l{i}" for i in range(n_languages)]
    total = lambda prefix: sum(F.col(f"{prefix}{n}") for n in names)
    suffixes = hosts.groupBy(F.col("suffix").alias("of_suffix")).agg(*[F.sum(n).alias(f"s_{n}") for n in names])
    world = hosts.agg(*[F.coalesce(F.sum(n), F.lit(0.0)).alias(f"w_{n}") for n in names])
    rows = hosts.join(suffixes, F.col("suffix").eqNullSafe(F.col("of_suffix"))).join(F.broadcast(world))
    smoothed = []
    for n in names:
        everywhere = (F.col(f"w_{n}") + 1) / (total("w_") + n_languages)
        of_suffix = (F.col(f"s_{n}") + PRIOR_PAGES * everywhere) / (total("s_") + PRIOR_PAGES)
        smoothed.append(F.log((F.col(n) + PRIOR_PAGES * of_suffix) / (total("") + PRIOR_PAGES)))
    return save(rows.select(F.col("suffix").alias("of_suffix"), F.col("host").alias("of_host"), F.array(*smoothed).alias("prior")), "language-priors")


def identify(
    df: DataFrame,
    names: list[str],
    model: np.ndarray,
    text: Column,
    declared: Column | None = None,
    suffix: Column | None = None,
    host: Column | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """``row`` (all columns of ``df``), ``language`` and its ``confidence`` for every row.

    Missing evidence (null, or an argument left out) counts for nothing. A text without
    letters, or a confidence below ``min_confidence``, gives a null language, as does a
    model without languages. A text declared in a language that the model doesn't know can't be
    compared and keeps that language.
    """
    none = F.lit(None).cast("string")
    if not names:
        row = F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row")
        return df.select(row, none.alias("language"), F.lit(None).cast("double").alias("confidence"))
    read = df.select(
        F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"),
        text_evidence(text, model).alias("text_log"),
        main_subtag(declared if declared is not None else none).alias("declared"),
        (suffix if suffix is not None else none).alias("suffix"),
        (host if host is not None else none).alias("host"),
    )
    priors = host_priors(read.select("suffix", "host", posterior(F.col("text_log")).alias("p")), len(names))
    wrong = (1 - DECLARED_RELIABILITY) / max(1, len(names) - 1)
    tags = [re.match("[a-z]*", n.lower())[0] for n in names]
    says = F.array(*[F.log(F.when(F.col("declared") == tag, DECLARED_RELIABILITY).otherwise(wrong)) for tag in tags])
    says = F.when(F.col("declared").isin(tags), says)
    add = lambda a, b: F.when(b.isNull(), a).otherwise(F.zip_with(a, b, lambda x, y: x + y))
    fused = read.join(
        small_side(priors), F.col("suffix").eqNullSafe(F.col("of_suffix")) & F.col("host").eqNullSafe(F.col("of_host")), "left"
    ).select("row", "declared", posterior(add(add(F.col("text_log"), says), F.col("prior"))).alias("p"))
    best = F.array_max("p")
    known = F.get(F.array(*map(F.lit, names)), (F.array_position("p", best) - 1).cast("int"))
    rare = best.isNotNull() & F.col("declared").isNotNull() & ~F.col("declared").isin(tags)
    return fused.select(
        "row",
        F.when(rare, F.col("declared")).when(best >= min_confidence, known).alias("language"),
        F.when(rare, DECLARED_RELIABILITY).otherwise(best).alias("confidence"),
    )


def identify_documents(docs: DataFrame) -> DataFrame:
    """``identify`` for a table of documents: ``lang`` is what the source declares, ``source`` the host.

    The text model is fitted on the declared languages of a bounded sample.
    """
    names, model = fit(docs, "doc_id", "text", "lang")
    return identify(docs, names, model, F.col("text"), declared=F.col("lang"), host=F.col("source"))
