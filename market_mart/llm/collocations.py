"""Phrases whose words occur together far more often than apart, per language.

Frequent phrases are found by partitioning: a phrase with enough occurrences in the corpus
has its proportional share of them in at least one of a few shards. So each shard is mined
for locally frequent phrases, shorter ones first, and a last pass counts all that any shard
found over the whole corpus. A fixed-size bitmap carries the phrases from pass to pass: two
phrases on one bit can let a rare one through to the last count, but lose none. Most phrases
are rare, so shards shuffle their counts packed, many in one row.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from market_mart.llm.batches import row_values
from market_mart.llm.staging import save

MAX_WORDS, MIN_COUNT = 4, 30
SHARDS = 2
# A longer phrase with this percentage of a phrase's occurrences replaces it.
COVERED = 80
BEST = 2000
BITMAP_BYTES = 1 << 24
# Shards count phrases by the upper 32 bits of their hashes, which are less to shuffle.
DROPPED_BITS = np.uint64(32)
# Larger counts than this are taken for it where shards count; it is far beyond any support.
MOST = np.uint64((1 << 32) - 1)
BYTES_AT_ONCE = 1 << 22
# A task sums up to so many counts before it sends them, in one row for each value of the hash's upper bits.
COUNTS_AT_ONCE, PART_BITS = 1 << 20, 10
# Lengths already mined, and the longest phrases to count, of each pass over a shard.
PASSES = ((0, 1), (1, 2), (2, MAX_WORDS))
# Marks that end a piece become full stops, tabs become spaces, and A-Z become lower case.
TRANSLATION = bytes(46 if chr(i) in ".,;:!?\n\x0b\x0c\r" else 32 if i == 9 else i + 32 if 65 <= i <= 90 else i for i in range(256))
COUNTS = "lang string, n long, phrase string"


def tokens_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Words of the texts of one language, with full stops between pieces, a few megabytes of text at a time."""
    held, size = {}, 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), row_values(batch.column("text"))):
            held.setdefault(lang, []).append(text.encode().translate(TRANSLATION))
            size += len(text)
            if size > BYTES_AT_ONCE:
                yield from ((lang, b".".join(texts).replace(b".", b" . ").split()) for lang, texts in held.items())
                held, size = {}, 0
    yield from ((lang, b".".join(texts).replace(b".", b" . ").split()) for lang, texts in held.items())


def phrase_counts(lang: str, tokens: list[bytes], found: np.ndarray, mined: int, longest: int) -> Iterator[tuple]:
    """Occurrences of each phrase up to ``longest`` words whose parts may all be frequent.

    Phrases of up to ``mined`` words are looked up in the bitmap ``found``. With all lengths
    mined, every phrase is returned with its words, and the number of all words without a
    phrase; else only the hashes of phrases longer than ``mined``. Yields counts, and
    phrases or hashes, per length.
    """
    codes, words = pd.factorize(np.array(tokens, object))
    hashes = pd.util.hash_array(np.array([b"%s %s" % (lang.encode(), word) for word in words], object), categorize=False)[codes]
    starts = codes != np.argmax(words == b".") if b"." in words else np.ones(len(codes), bool)
    last, same, keys = mined == longest, codes.astype(np.int64), hashes.copy()
    if last:
        yield [starts.sum()], [None]
    for length in range(1, longest + 1):
        if length > 1:
            starts = starts & np.append(starts[1:], False)
        at = np.flatnonzero(starts)
        if length > 1:
            same[at] = same[at] * len(words) + codes[at + length - 1]
            keys[at] = (keys[at] ^ (keys[at] >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + hashes[at + length - 1]
        if length <= mined:
            bits = (keys[at] >> DROPPED_BITS) % np.uint64(8 * BITMAP_BYTES)
            at = at[found[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1 == 1]
            starts = np.zeros(len(codes), bool)
            starts[at] = True
        # Phrases are told apart by the numbers of their words, not by their hashes.
        _, first, same[at], counts = np.unique(same[at], return_index=True, return_inverse=True, return_counts=True)
        if last:
            yield counts, [b" ".join(tokens[i : i + length]).decode() for i in at[first]]
        elif length > mined:
            yield counts, keys[at[first]] >> DROPPED_BITS


def summed(entries: np.ndarray) -> np.ndarray:
    """Entries with equal hashes (upper 32 bits) made one by adding their counts (lower 32 bits), in order."""
    entries = np.sort(entries)
    hashes, first = np.unique(entries >> np.uint64(32), return_index=True)
    counts = np.add.reduceat(entries & MOST, first) if len(first) else first.astype(np.uint64)
    return hashes << np.uint64(32) | np.minimum(counts, MOST)


def packed(entries: np.ndarray) -> pa.RecordBatch:
    """One row for each value of the hashes' upper bits, with the entries' first bytes, then their second ones and so on."""
    entries = summed(entries)
    parts, starts = np.unique(entries >> np.uint64(64 - PART_BITS), return_index=True)
    rows = [part.view(np.uint8).reshape(-1, 8).T.tobytes() for part in np.split(entries, starts[1:])] if len(parts) else []
    return pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int32)), pa.array(rows, pa.binary())], ["part", "entries"])


def unpacked(row: bytes) -> np.ndarray:
    return np.frombuffer(row, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


def frequent_in_shards(texts: DataFrame, found: np.ndarray, mined: int, longest: int) -> DataFrame:
    """Hashes of phrases longer than ``mined`` words with enough occurrences in one of the shards."""
    least = math.ceil(MIN_COUNT / SHARDS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for lang, tokens in tokens_by_language(batches):
            for counts, hashes in phrase_counts(lang, tokens, found, mined, longest):
                held.append(hashes << np.uint64(32) | counts.astype(np.uint64))
                size += len(hashes)
                if size > COUNTS_AT_ONCE:
                    yield packed(np.concatenate(held))
                    held, size = [], 0
        if held:
            yield packed(np.concatenate(held))

    def frequent(rows: pa.Table) -> pa.Table:
        entries = summed(np.concatenate([unpacked(row) for row in rows["entries"].to_pylist()]))
        entries = entries[(entries & MOST) >= least]
        return pa.table({"hash": (entries >> np.uint64(32)).view(np.int64)})

    # Any split into shards will do: with less than its share in every one, a phrase is too rare in all.
    shard = (F.spark_partition_id() % SHARDS).alias("shard")
    counts = texts.mapInArrow(count, "part int, entries binary").select(shard, "part", "entries")
    return counts.groupBy("shard", "part").applyInArrow(frequent, "hash long")


def counted(texts: DataFrame, found: np.ndarray) -> DataFrame:
    """Counts of all phrases found, with their words, in each part of the corpus, to be summed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, tokens in tokens_by_language(batches):
            for counts, phrases in phrase_counts(lang, tokens, found, MAX_WORDS, MAX_WORDS):
                columns = [lang] * len(counts), counts, phrases
                yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, schema)], schema=schema)

    schema = pa.schema([("lang", pa.string()), ("n", pa.int64()), ("phrase", pa.string())])
    return texts.mapInArrow(count, COUNTS)


def frequent_phrases(texts: DataFrame) -> DataFrame:
    """Exact counts of all phrases with ``MIN_COUNT`` occurrences in a language, and of all its words (null phrase)."""
    found = np.zeros(BITMAP_BYTES, np.uint8)
    for mined, longest in PASSES:
        local = frequent_in_shards(texts, found, mined, longest)
        bit = F.col("hash") % (8 * BITMAP_BYTES) + 1
        maps = local.groupBy(F.bitmap_bucket_number(bit).alias("place")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
        for place, bits in maps.collect():
            part = np.frombuffer(bits, np.uint8)
            found[(place - 1) * len(part) : place * len(part)] |= part
    counts = counted(texts, found).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counts.where((F.col("n") >= MIN_COUNT) | F.col("phrase").isNull())


def collocations(df: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The best phrases of two to four words of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase that occurs ``a`` times is cut in two parts with ``l`` and ``r`` occurrences,
    where 2,000,000 a / (l + r) is least; that is its score. Phrases that mostly occur within
    a longer one are left out. Phrases don't cross punctuation or line ends. A null text
    counts as empty, a null language as ``und``; repeated rows count each time, and a language
    without a frequent phrase has no row.
    """
    texts = df.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    counts = save(frequent_phrases(texts), "frequent-phrases")
    phrases = counts.where("phrase is not null").select(
        "lang", F.size(F.split("phrase", " ")).alias("n_words"), "phrase", F.col("n").cast("decimal(19,0)").alias("a")
    )
    candidates = phrases.where("n_words > 1")

    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
    cuts = cuts.withColumns({"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - n_words)")})
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    score = F.expr("a * 2000000 div (l + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    part = "transform(sequence(1, n_words - size + 1), start -> array_join(slice(split(phrase, ' '), start, size), ' '))"
    within = candidates.where("n_words > 2").select(
        "lang", F.col("a").alias("longer"), F.explode(F.expr(f"flatten(transform(sequence(2, n_words - 1), size -> {part}))")).alias("phrase")
    )
    within = within.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    alone = scored.join(within, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * COVERED))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST)
    totals = counts.where("phrase is null").select("lang", "n")
    numbers = {"a": F.col("a"), "l": F.col("cut.l"), "r": F.col("cut.r"), "n": F.col("n"), "score": F.col("cut.score")}
    return best.join(totals, "lang").select("lang", "rank", "phrase", *[value.cast("long").alias(name) for name, value in numbers.items()])
