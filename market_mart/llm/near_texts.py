"""Near-duplicate texts by ProbMinHash signatures, banding and verification.

A text is its five-word shingles, weighted by their counts. Every shingle sends points of
a Poisson process whose rate is its weight to random registers; a register keeps the
shingle that arrives first, and a shingle stops once it can't be first anywhere. Two
registers agree with the probability Jaccard similarity of the texts.
"""

import hashlib
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from market_mart.llm.batches import row_lists
from market_mart.llm.components import components
from market_mart.llm.staging import save, small_side

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# Twenty bands of five registers meet for 99.96 % of the pairs at similarity 0.8.
BANDS, BAND_REGISTERS = 20, 5
TEXTS_AT_ONCE = 128
# A part of a cluster that one task compares with another part.
PART_TEXTS, PART_CHARS = 256, 4 << 20
COLUMNS_AT_ONCE = 1 << 13
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct five-word shingles of up to 4096 texts: number of the text, 52-bit hash, count.

    Words are compared in lower case. A text with fewer words has one shingle, of all of them.
    """
    words = [text.lower().split() for text in texts]
    words = [w + [""] * (SHINGLE_WORDS - len(w)) for w in words]
    hashes = pd.util.hash_array(np.array(list(chain.from_iterable(words)), object), categorize=False)
    text = np.repeat(np.arange(len(words), dtype=np.uint64), [len(w) for w in words])
    mixed = np.zeros(len(hashes) - SHINGLE_WORDS + 1, np.uint64)
    for i in range(SHINGLE_WORDS):
        mixed = mixed * GOLDEN + hashes[i : i + len(mixed)]
    inside = text[: len(mixed)] == text[SHINGLE_WORDS - 1 :]
    found = (text[: len(mixed)][inside] << np.uint64(52)) | (mix(mixed[inside]) >> np.uint64(12))
    found, counts = np.unique(found, return_counts=True)
    return (found >> np.uint64(52)).astype(int), found & np.uint64((1 << 52) - 1), counts.astype(float)


def signatures_of(texts: list[str], registers: int = BANDS * BAND_REGISTERS) -> np.ndarray:
    """For each text (with words), the shingle that arrives first at each register."""
    text, found, weights = shingle_counts(texts)
    first = np.full(len(texts) * registers, np.inf)
    owner = np.zeros(len(first), np.uint64)
    time, step = np.zeros(len(found)), np.zeros(1, np.uint64)
    while len(found):
        step += np.uint64(1)
        random = mix(found + step * GOLDEN)
        time = time - np.log(((random >> np.uint64(11)).astype(float) + 1) / 2.0**53) / weights
        # A shingle that comes later than the latest first arrival can't win a register any more.
        going = time < first.reshape(-1, registers).max(1)[text]
        text, found, weights, time = text[going], found[going], weights[going], time[going]
        register = text * registers + (mix(random[going]) % np.uint64(registers)).astype(int)
        np.minimum.at(first, register, time)
        won = time == first[register]
        owner[register[won]] = found[won]
    return owner.reshape(-1, registers)


def weighted_similarity(of: np.ndarray, p: np.ndarray, q: np.ndarray, total_p: float, total_q: np.ndarray) -> np.ndarray:
    """Probability Jaccard similarity of one text with each of several others.

    ``of`` numbers the other text of each common shingle, ``p`` and ``q`` are its counts in
    both, and the totals are the counts of all shingles.
    """
    order = np.lexsort((p / q, of))
    of, p, q = of[order], p[order], q[order]
    n = len(total_q)
    sum_q, begin = np.bincount(of, q, n), np.searchsorted(of, np.arange(n))
    upto = lambda x: np.cumsum(x) - np.append(0, np.cumsum(x))[begin][of]
    # For each common shingle i, the sum over all shingles j of max(p_j, q_j p_i / q_i).
    top = total_p - upto(p) + p / q * (upto(q) + (total_q - sum_q)[of])
    return np.bincount(of, p / top, n)


def similarity(text_a: str, text_b: str) -> float:
    """Probability Jaccard similarity of two texts; without repeated shingles it is the plain one."""
    (_, a, p), (_, b, q) = shingle_counts([text_a]), shingle_counts([text_b])
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    return float(weighted_similarity(np.zeros(len(in_a), int), p[in_a], q[in_b], p.sum(), np.array([q.sum()]))[0])


def signatures(df: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, a hash ``same`` of the word sequence (null without words) and the hashes of the ``bands``."""

    @F.arrow_udf(T.StructType().add("same", T.BinaryType()).add("bands", T.ArrayType(T.LongType())))
    def sign(texts: pa.Array) -> pa.Array:
        same, bands = [None] * len(texts), [None] * len(texts)
        for number, rows in enumerate(row_lists(texts, TEXTS_AT_ONCE)):
            part = [i for i, text in enumerate(rows) if text and not text.isspace()]
            if not part:
                continue
            owners = signatures_of([rows[i] for i in part]).reshape(-1, BANDS, BAND_REGISTERS)
            band = np.broadcast_to(mix(np.arange(1, BANDS + 1, dtype=np.uint64)), owners.shape[:2])
            for register in range(BAND_REGISTERS):
                band = mix(band * GOLDEN + owners[:, :, register])
            for i, values in zip(part, band.view(np.int64).tolist()):
                at = number * TEXTS_AT_ONCE + i
                same[at] = hashlib.blake2b(" ".join(rows[i].lower().split()).encode(), digest_size=16).digest()
                bands[at] = values
        return pa.StructArray.from_arrays([pa.array(same, pa.binary()), pa.array(bands, pa.list_(pa.int64()))], ["same", "bands"])

    signed = df.select(F.col(key).alias("key"), sign(F.col(text)).alias("signed"))
    return signed.select("key", "signed.same", "signed.bands")


def linked_texts(texts: list[str], left: np.ndarray, right: np.ndarray, min_similarity: float) -> np.ndarray:
    """Pairs (left x right, boolean) of texts that are at least so similar."""
    found = [shingle_counts([text]) for text in texts]
    size = np.array([len(f[1]) for f in found])
    text, weight = np.repeat(np.arange(len(texts)), size), np.concatenate([f[2] for f in found])
    _, place, times = np.unique(np.concatenate([f[1] for f in found]), return_inverse=True, return_counts=True)
    total = np.bincount(text, weight, len(texts))
    repeats = total > size
    # Only shingles of several texts count for an overlap; they are taken a block at a time.
    column, use = (np.cumsum(times > 1) - 1)[place], (times > 1)[place]
    order = np.flatnonzero(use)[np.argsort(column[use], kind="stable")]
    row, at, root = text[order], column[order], np.sqrt(weight / total[text])[order].astype(np.float32)
    common, bound = np.zeros((2, len(left), len(right)), np.float32)
    for start in range(0, int((times > 1).sum()), COLUMNS_AT_ONCE):
        part = slice(*np.searchsorted(at, [start, start + COLUMNS_AT_ONCE]))
        block = np.zeros((len(texts), at[part][-1] - start + 1), np.float32)
        for value, sums in ((1, common), (root[part], bound))[: 1 + repeats.any()]:
            block[row[part], at[part] - start] = value
            sums += block[left] @ block[right].T
    near = common >= min_similarity * (size[left][:, None] + size[right] - common) - 1e-3
    # With repeated shingles the similarity is at most the sum of the roots' products.
    open_pairs = (repeats[left][:, None] | repeats[right]) & (bound >= min_similarity - 1e-3)
    near &= ~(repeats[left][:, None] | repeats[right])
    own, ends = np.zeros(len(times)), np.cumsum(size)
    for a in np.flatnonzero(open_pairs.any(1)):
        others = np.flatnonzero(open_pairs[a])
        mine = slice(ends[left[a]] - size[left[a]], ends[left[a]])
        own[place[mine]] = weight[mine]
        theirs = np.concatenate([np.arange(ends[b] - size[b], ends[b]) for b in right[others]])
        of, p, q = np.repeat(np.arange(len(others)), size[right[others]]), own[place[theirs]], weight[theirs]
        near[a, others] = weighted_similarity(of[p > 0], p[p > 0], q[p > 0], total[left[a]], total[right[others]]) >= min_similarity
        own[place[mine]] = 0
    return near


def link_part(rows: pd.DataFrame, min_similarity: float) -> pd.DataFrame:
    """Links between the two parts of a cluster that meet here, or within one part: per text the first one of its linked group."""
    rows = rows.sort_values("key", ignore_index=True)
    left, right = (np.flatnonzero(rows["part"] == rows[side].iloc[0]) for side in ("low", "high"))
    a, b = np.nonzero(linked_texts(rows["text"].to_list(), left, right, min_similarity))
    a, b = left[a], right[b]
    joined, before = np.arange(len(rows)), None
    while before is None or (joined != before).any():
        before = joined.copy()
        np.minimum.at(joined, a, before[b])
        np.minimum.at(joined, b, before[a])
    moved = np.flatnonzero(joined != np.arange(len(rows)))
    return pd.DataFrame({"a": rows["key"].to_numpy()[moved], "b": rows["key"].to_numpy()[joined[moved]]})


def near_groups(df: DataFrame, key: str = "doc_id", text: str = "text", min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Group of every row: ``key`` and ``group``, the smallest key linked to it directly or through others.

    Texts with the same words are one text. Of the others, texts that share a band form a
    cluster, also through others, and all texts of a cluster are compared with each other.
    A large cluster is split into parts, of which every two meet in a task of their own.
    Null texts and texts without words form groups of their own. Keys must be unique;
    rows with a null key are left out, having nothing to be named by.
    """
    signed = save(signatures(df.where(F.col(key).isNotNull()), key, text), "near-signatures")
    copies = signed.where("same is not null").groupBy("same").agg(F.min(F.struct("key", "bands")).alias("first"))
    copies = save(copies.select("same", F.col("first.key").alias("first"), "first.bands"), "near-copies")
    rows = copies.select("first", F.explode("bands").alias("band"))
    pivots = rows.groupBy("band").agg(F.min("first").alias("pivot"), F.max("first").alias("last")).where("pivot <> last")
    met = rows.join(pivots, "band").where("first <> pivot").select(F.col("pivot").alias("a"), F.col("first").alias("b"))
    clusters = small_side(save(components(met), "near-clusters"))
    texts = df.select(F.col(key).alias("key"), F.col(text).alias("text")).join(clusters, F.col("key") == F.col("node"))
    texts = save(texts.select("key", "text", F.col("component").alias("cluster")), "near-texts")
    parts = F.greatest(F.ceil(F.count("*") / PART_TEXTS), F.ceil(F.sum(F.length("text")) / PART_CHARS)).cast("int")
    sizes = save(texts.groupBy("cluster").agg(parts.alias("parts")), "near-sizes")
    placed = texts.join(small_side(sizes), "cluster").withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    placed = placed.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("parts", "other")
    kind = df.schema[key].dataType
    links = placed.groupBy("cluster", "low", "high").applyInPandas(
        lambda part: link_part(part, min_similarity), T.StructType().add("a", kind).add("b", kind)
    )
    groups = components(links)
    found = copies.join(groups, F.col("first") == F.col("node"), "left").select(
        F.col("same").alias("of_same"), F.coalesce("component", "first").alias("group")
    )
    joined = signed.select("key", "same").join(found, F.col("same") == F.col("of_same"), "left")
    return joined.select(F.col("key").alias(key), F.coalesce("group", "key").alias("group"))
