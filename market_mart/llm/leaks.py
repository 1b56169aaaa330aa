"""Benchmark decontamination by spaced seeds.

A mask such as 1101000111 hashes the words at its ones and ignores those at its
zeros, so a text still meets the test item it leaks when some words were replaced.
Every meeting fixes an alignment of document and item, which is then compared word by
word around the hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from market_mart.llm.staging import save, small_side

# Whichever fifth of an item's words is replaced, some mask meets the rest: one of MASKS
# in items of SHORT_ITEM words or more, one of SHORT_MASKS in those of MIN_WORDS or more.
MASKS = ("1101111", "110010001011", "1101000111", "11101100001")
SHORT_MASKS = ("1111", "11011")
SHORT_ITEM, MIN_WORDS = 13, 7
WINDOW_WORDS = 20
MIN_EQUAL = 0.8


def words(text: Column) -> Column:
    """Lower-case words (letters and digits) of a text."""
    return F.filter(F.split(F.lower(text), "[^\\p{L}\\p{N}]+"), lambda w: w != "")


def spaced_seed(hashes: str, at: str, mask: str) -> Column:
    """Hash of the words at the mask's ones, laid on the words from ``at`` on; null where it doesn't fit."""
    used = [F.get(hashes, F.col(at) + i) for i, bit in enumerate(mask) if bit == "1"]
    return F.when(F.col(at) + len(mask) <= F.size(hashes), F.xxhash64(F.lit(int(mask, 2)), *used))


def seeds(df: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """``words`` exploded to one row per mask and position (``at``, ``seed``).

    Positions are exploded before they are hashed, as Spark compiles that but not a hash
    within a lambda. The outer forms keep Catalyst from testing the arrays for emptiness in a
    filter below, which would split every text twice; null seeds join nothing.
    """
    keep = [c for c in df.columns if c != "words"]
    last = F.size("hashes") - min(map(len, masks))
    return (
        df.select(*keep, F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
        .select(*keep, "hashes", F.explode_outer(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("at"))
        .select(*keep, "at", F.explode_outer(F.array(*[spaced_seed("hashes", "at", mask) for mask in masks])).alias("seed"))
    )


def best_share(equal: str, window: int) -> Column:
    """Largest mean of the 0/1 array ``equal`` over ``window`` neighbours, or over all of a shorter array."""
    length = F.least(F.size(equal), F.lit(window))
    starts = F.sequence(F.lit(1), F.size(equal) - length + 1)
    sums = F.transform(starts, lambda at: F.aggregate(F.slice(equal, at, length), F.lit(0), lambda a, b: a + b))
    return F.array_max(sums) / length


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
    masks: tuple[str, ...] = MASKS,
    window: int = WINDOW_WORDS,
    min_equal: float = MIN_EQUAL,
) -> DataFrame:
    """Document and item pairs that overlap: ``doc_id``, ``item_id``, ``overlap``.

    A pair is reported if in some ``window`` words of the item (all of a shorter one) at
    least the share ``min_equal`` stands at the same places in the document; ``overlap`` is
    the largest such share. Items with fewer than ``MIN_WORDS`` words, and null or empty
    texts, meet nothing. Repeated rows give one pair.
    """
    item_words = save(items.select(F.col(item_id).alias("item"), words(F.col(text)).alias("words")).distinct(), "leak-items")
    item_seeds = seeds(item_words.where(F.size("words") >= SHORT_ITEM), masks)
    short = item_words.where(F.size("words").between(MIN_WORDS, SHORT_ITEM - 1))
    if not short.isEmpty():
        item_seeds, masks = item_seeds.unionByName(seeds(short, SHORT_MASKS)), masks + SHORT_MASKS
    item_seeds = save(item_seeds.where("seed is not null").withColumnRenamed("at", "item_at").distinct(), "leak-seeds")
    read = docs.select(F.col(doc_id).alias("doc"), words(F.col(text)).alias("words"))
    hits = save(
        seeds(read, masks)
        .join(small_side(item_seeds), "seed")
        .select("doc", "item", (F.col("at") - F.col("item_at")).alias("shift"))
        .distinct(),
        "leak-hits",
    )
    aligned = small_side(hits.withColumnRenamed("doc", "hit_doc"))
    item_side = small_side(item_words.withColumnsRenamed({"words": "item_words", "item": "of_item"}))
    same = F.transform("item_words", lambda w, i: F.coalesce((F.get("words", i + F.col("shift")) == w).cast("int"), F.lit(0)))
    compared = save(
        read.join(aligned, F.col("doc").eqNullSafe(F.col("hit_doc")))
        .join(item_side, F.col("item").eqNullSafe(F.col("of_item")))
        .select("doc", "item", same.alias("equal")),
        "leak-alignments",
    )
    return (
        compared.groupBy(F.col("doc").alias(doc_id), F.col("item").alias(item_id))
        .agg(F.max(best_share("equal", window)).alias("overlap"))
        .where(F.col("overlap") >= min_equal)
    )


def drop_leaks(docs: DataFrame, leaks: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that no leak names, with all their columns."""
    named = small_side(save(leaks.select(F.col(doc_id).alias("leaked")).distinct(), "leaked"))
    return docs.join(named, docs[doc_id].eqNullSafe(named["leaked"]), "left_anti")


def drop_leaking_texts(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text overlaps no item, with all their columns.

    Rows are judged by their text alone: they may share an id or have none. Null and empty texts stay.
    """
    of_text = F.xxhash64(text)
    found = find_leaks(docs.select(of_text.alias("doc_id"), F.col(text).alias("text")), items)
    named = small_side(save(found.select(F.col("doc_id").alias("leaked")).distinct(), "leaked"))
    return docs.join(named, F.xxhash64(docs[text]) == named["leaked"], "left_anti")
