"""Hard negatives for contrastive training: rows of another label that score just below an anchor's positives.

Anchors and candidates meet in tiles of bounded size. A tile is an exact integer matrix
product by Strassen's recursion; of its scores only the best few per anchor leave the tile,
and those of all tiles merge into the best few overall.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from market_mart.llm.staging import save

POSITIVES, NEGATIVES = 5, 3
# A negative scores between these percentages of the positive.
LOWEST, HIGHEST = 50, 95
SCALE = 256
# Rows of either side of a tile, anchors scored at a time, and the side below which matrices are multiplied plainly.
TILE_ROWS, ANCHORS_AT_ONCE, PLAIN_SIDE = 4096, 256, 32
# Larger components and scores count as this.
LARGEST = 2**62


def strassen(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Product of two integer matrices with seven products of their quarters instead of eight.

    Odd sides are padded with zeros. Sums that pass 64 bits on the way wrap around and back.
    """
    rows, inner, columns = *left.shape, right.shape[1]
    if min(rows, inner, columns) <= PLAIN_SIDE:
        return left @ right
    a = np.pad(left, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(right, ((0, inner % 2), (0, columns % 2)))
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    corners = strassen(a11 + a22, b11 + b22)
    low_left, top_right = strassen(a21 + a22, b11), strassen(a11, b12 - b22)
    low_right, top_left = strassen(a22, b21 - b11), strassen(a11 + a12, b22)
    low, top = strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    product = np.block([[corners + low_right - top_left + top, top_right + top_left], [low_left + low_right, corners - low_left + top_right + low]])
    return product[:rows, :columns]


def whole_numbers(vectors: pd.Series, length: int) -> np.ndarray:
    """Matrix of floor(256 x) of every component, with zeros up to ``length``."""
    padded = np.zeros((len(vectors), length))
    for row, vector in zip(padded, vectors):
        row[: len(vector)] = vector
    with np.errstate(over="ignore"):
        return np.clip(np.floor(padded * SCALE), -LARGEST, LARGEST).astype(np.int64)


def scored(anchors: pd.DataFrame, candidates: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Some anchors at a time with the positions of all candidates, best first, and their scores in that order."""
    length = max(len(vector) for side in (anchors, candidates) for vector in side["vector"])
    left, right = whole_numbers(anchors["vector"], length), whole_numbers(candidates["vector"], length).T
    largest = length * int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0))
    if largest * 100 >= 2 * LARGEST:  # Python's integers have no limit
        left, right = left.astype(object), right.astype(object)
    for start in range(0, len(anchors), ANCHORS_AT_ONCE):
        part = slice(start, start + ANCHORS_AT_ONCE)
        scores = np.clip(strassen(left[part], right), -LARGEST, LARGEST)
        order = np.argsort(-scores, axis=1, kind="stable")
        yield anchors.iloc[part], order, np.take_along_axis(scores, order, 1)


def first_of_rows(wanted: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the first ``count`` true cells of each row."""
    return np.nonzero(wanted & (np.cumsum(wanted, axis=1) <= count))


def tile_positives(anchors: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
    """The best rows of an anchor's own label in one tile."""
    if anchors.empty or candidates.empty:
        return pd.DataFrame({"anchor": [], "positive": [], "score": []}, dtype=np.int64)
    candidates = candidates.sort_values("id")
    ids, labels, found = candidates["id"].to_numpy(), candidates["label"].to_numpy(), []
    for some, order, scores in scored(anchors, candidates):
        own = some["id"].to_numpy()
        wanted = (labels[order] == some["label"].to_numpy()[:, None]) & (ids[order] != own[:, None])
        row, column = first_of_rows(wanted, POSITIVES)
        found.append(pd.DataFrame({"anchor": own[row], "positive": ids[order[row, column]], "score": scores[row, column].astype(np.int64)}))
    return pd.concat(found)


def tile_negatives(anchors: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
    """The best rows of other labels in the window below each positive of an anchor, in one tile."""
    names = ["anchor", "positive", "positive_score", "negative", "score"]
    if anchors.empty or candidates.empty:
        return pd.DataFrame({name: [] for name in names}, dtype=np.int64)
    candidates = candidates.sort_values("id")
    ids, labels, found = candidates["id"].to_numpy(), candidates["label"].to_numpy(), []
    for some, order, scores in scored(anchors, candidates):
        other = labels[order] != some["label"].to_numpy()[:, None]
        for place in range(POSITIVES):
            has = (some["positives"].map(len) > place).to_numpy()
            positives = some["positives"][has].map(lambda found: found[place])
            positive = np.array([p["positive"] for p in positives], np.int64)
            limit = np.array([p["score"] for p in positives], scores.dtype)
            part = scores[has]
            wanted = other[has] & (part * 100 <= (limit * HIGHEST)[:, None]) & (part * 100 >= (limit * LOWEST)[:, None])
            row, column = first_of_rows(wanted, NEGATIVES)
            values = (some["id"].to_numpy()[has][row], positive[row], limit[row].astype(np.int64), ids[order[has][row, column]], part[row, column].astype(np.int64))
            found.append(pd.DataFrame(dict(zip(names, values))))
    return pd.concat(found)


def hard_negatives(df: DataFrame, is_anchor: Column, key: str = "vec_id", label: str = "label", embedding: str = "embedding") -> DataFrame:
    """Up to three hard negatives per anchor and positive: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    A score is the inner product of the components times 256, rounded down. An anchor's
    positives are the five best other rows of its label; its negatives are the best rows of
    other labels that score 50 to 95 % of the positive. Ties go to the smaller key.
    Rows with a null key, label or vector, or with a null or non-finite component, take no
    part. Rows that share a key count once, as the one with the smallest label and vector.
    Shorter vectors count as filled up with zeros. Components and scores beyond 2^62 count
    as 2^62.
    """
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.where(F.col(key).isNotNull() & F.col(label).isNotNull() & finite).select(
        F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(embedding).cast("array<double>").alias("vector"), is_anchor.alias("is_anchor")
    )
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("id", "row.*")
    rows = save(rows, "labelled-vectors")
    anchors = rows.where("is_anchor").drop("is_anchor")
    n_rows, n_anchors = rows.count(), anchors.count()
    row_tiles, anchor_tiles = max(1, math.ceil(n_rows / TILE_ROWS)), max(1, math.ceil(n_anchors / TILE_ROWS))

    def dealt(side: DataFrame, own: str, tiles: int, other: str, others: int) -> DataFrame:
        """Every row in one tile of its own side, against all tiles of the other."""
        side = side.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(tiles)).cast("int"))
        return side.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    candidates = dealt(rows.drop("is_anchor"), "row_tile", row_tiles, "anchor_tile", anchor_tiles).groupBy("row_tile", "anchor_tile")

    def against_all(side: DataFrame, best, schema: str) -> DataFrame:
        tiles = dealt(side, "anchor_tile", anchor_tiles, "row_tile", row_tiles).groupBy("row_tile", "anchor_tile")
        return tiles.cogroup(candidates).applyInPandas(best, schema)

    # Spark keeps the first rows of each window before the shuffle too, so the tiles' results stay small.
    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "positive")
    positives = against_all(anchors, tile_positives, "anchor long, positive long, score long")
    positives = positives.withColumn("place", F.row_number().over(order)).where(F.col("place") <= POSITIVES)
    positives = positives.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("place", "positive", "score"))).alias("positives"))
    paired = save(anchors.join(positives, F.col("id") == F.col("anchor")).drop("anchor"), "anchor-positives")
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "negative")
    negatives = against_all(paired, tile_negatives, "anchor long, positive long, positive_score long, negative long, score long")
    negatives = negatives.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NEGATIVES)
    return negatives.select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("negative").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )
