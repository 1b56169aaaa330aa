"""Near-duplicate vectors by collision-counting projections.

Vectors are projected on many random lines. Two vectors collide on a line if one lies in
the window centred on the other; pairs that collide on enough lines are verified by their
cosine. The window of a line holds a large share of all vectors in any data, so the pairs
counted are those that share a cell first: the side of some further lines on which they
lie, tried in several tables. Every pair is counted in the first table it meets in.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_mart.llm.components import components
from market_mart.llm.staging import save, small_side

MIN_COSINE = 0.9
# Chance that a pair at the least cosine meets in no table, and that it collides too rarely.
MISSED = 0.001
LINES, HALF_WINDOW = 24, 0.9
CELL_VECTORS = 1024
DENSE = 32


def collisions_needed(cosine: float) -> int:
    """Largest count that a pair at ``cosine`` reaches with probability 1 - ``MISSED``."""
    hit = math.erf(HALF_WINDOW / math.sqrt(2 - 2 * cosine) / math.sqrt(2))
    below, count = 0.0, 0
    while (below := below + math.comb(LINES, count) * hit**count * (1 - hit) ** (LINES - count)) <= MISSED:
        count += 1
    return count


def tables_for(n_vectors: int, cosine: float) -> tuple[int, int]:
    """Lines per table, so that cells stay small, and the tables that a pair at ``cosine`` needs to meet in."""
    bits = max(1, math.ceil(math.log2(max(2, n_vectors / (CELL_VECTORS / 4)))))
    meets = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - meets))


def cells_of(vectors: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """Cell of each vector in each table: the sides of ``bits`` lines on which it lies."""
    lines = np.random.default_rng(0).standard_normal((vectors.shape[1], tables * bits))
    sides = (vectors @ lines > 0).reshape(len(vectors), tables, bits)
    return sides @ (1 << np.arange(bits, dtype=np.int64))


def colliding(left: np.ndarray, right: np.ndarray, needed: int) -> np.ndarray:
    """Pairs that lie in each other's window on ``needed`` lines at least (left x right, boolean)."""
    lines = np.random.default_rng(1).standard_normal((left.shape[1], LINES))
    centres, others = left @ lines, right @ lines
    counts = np.zeros((len(left), len(right)), np.int8)
    for line in range(LINES):
        order = np.argsort(others[:, line])
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order))
        ends = np.searchsorted(others[order, line], [centres[:, line] - HALF_WINDOW, centres[:, line] + HALF_WINDOW])
        counts += (rank >= ends[0][:, None]) & (rank < ends[1][:, None])
    return counts >= needed


def cosines(left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines of the pairs of unit vectors ``left[a]`` and ``right[b]``.

    Among copies most pairs collide; then one product of both sides is faster than as many single ones.
    """
    if len(a) * DENSE > len(left) * len(right):
        return (left @ right.T)[a, b]
    return np.einsum("ij,ij->i", left[a], right[b])


def link_part(rows: pd.DataFrame, min_cosine: float, bits: int, tables: int) -> pd.DataFrame:
    """Links between the two parts of a cell that meet here, or within one part.

    Returns per vector with links: how many (copies counted), and a vector of the same
    linked group (``joined``), which is enough to join the groups of all cells.
    """
    table, low, high = (int(rows[c].iloc[0]) for c in ("table", "low", "high"))
    vectors = np.stack(rows["embedding"]).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cells = cells_of(vectors, bits, tables)[:, :table]
    ids, copies, part = rows["vec"].to_numpy(), rows["copies"].to_numpy(), rows["part"].to_numpy()
    left, right = np.flatnonzero(part == low), np.flatnonzero(part == high)
    found = []
    for start in range(0, len(left), 256):
        chunk = left[start : start + 256]
        a, b = np.nonzero(colliding(vectors[chunk], vectors[right], collisions_needed(min_cosine)))
        near = cosines(vectors[chunk], vectors[right], a, b) >= min_cosine
        a, b = chunk[a[near]], right[b[near]]
        once = (a < b) if low == high else np.ones(len(a), bool)
        found.append(np.stack([a, b])[:, once & ~(cells[a] == cells[b]).any(1)])
    a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), int)
    links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    joined, before = ids.copy(), None
    while before is None or (joined != before).any():
        before = joined.copy()
        np.minimum.at(joined, a, before[b])
        np.minimum.at(joined, b, before[a])
    linked = links > 0
    return pd.DataFrame({"vec": ids[linked], "links": links[linked].astype(np.int64), "joined": joined[linked]})


def near_vectors(df: DataFrame, key: str = "vec_id", embedding: str = "embedding", min_cosine: float = MIN_COSINE) -> DataFrame:
    """Per row: ``key``, ``n_links`` (other rows at ``min_cosine`` or more) and ``component``, the smallest linked key.

    Equal vectors are compared once and counted as often as they occur. Vectors that are
    null, empty or zero, or hold null or non-finite components, link with nothing, and
    vectors of different lengths don't link. Keys must be unique and not null.
    """
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = df.where(F.col(key).isNotNull() & finite & F.exists(embedding, lambda x: x != 0))
    usable = usable.select(F.col(key).alias("vec_key"), F.col(embedding).cast("array<double>").alias("vector"))
    distinct = save(usable.groupBy("vector").agg(F.min("vec_key").alias("vec"), F.count("*").alias("copies")), "vectors")
    bits, tables = tables_for(distinct.count(), min_cosine)

    @F.pandas_udf("array<long>")
    def cells(vectors: pd.Series) -> pd.Series:
        lengths, out = vectors.map(len).to_numpy(), [None] * len(vectors)
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            for i, cell in zip(at, cells_of(np.stack(vectors.iloc[at]), bits, tables)):
                out[i] = cell
        return pd.Series(out)

    rows = distinct.select("vec", "copies", F.col("vector").cast("array<float>").alias("embedding"), F.size("vector").alias("length"), F.posexplode(cells("vector")).alias("table", "cell"))
    place = ["table", "cell", "length"]
    sizes = rows.groupBy(*place).agg(F.ceil(F.count("*") / (2 * CELL_VECTORS)).cast("int").alias("parts"))
    # A crowded cell is split into parts, and every two parts meet in a task of their own.
    part = F.pmod(F.xxhash64("vec"), F.col("parts")).cast("int")
    rows = rows.join(small_side(save(sizes, "vector-cells")), place).withColumn("part", part)
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = rows.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
    found = save(
        rows.groupBy(*place, "low", "high").applyInPandas(
            lambda cell: link_part(cell, min_cosine, bits, tables), "vec long, links long, joined long"
        ),
        "vector-links",
    )
    counts = found.groupBy(F.col("vec").alias("of_vec")).agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("vec").alias("a"), F.col("joined").alias("b")))
    linked = (
        distinct.join(counts, F.col("vec") == F.col("of_vec"), "left")
        .join(groups, F.col("vec") == F.col("node"), "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec").alias("component"))
    )
    named = usable.join(linked, "vector").select(F.col("vec_key").alias("linked_key"), "n_links", "component")
    return df.select(key).join(named, F.col(key) == F.col("linked_key"), "left").select(
        key, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", key).cast("long").alias("component")
    )
