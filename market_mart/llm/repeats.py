"""Exact removal of long byte strings that also start in an earlier document.

Every 50-byte string holds an anchor, the 24 bytes of it that hash lowest, so equal
strings share their anchor. Documents are read in blocks; anchors that stand in one
document only are set aside, and the contexts of the others meet by anchor. There a
suffix array gives the Burrows-Wheeler order of the contexts, and intervals of rows are
extended backwards level by level (common prefixes of length 1, 2, 4, ...) up to the least
length; an interval that is left is one repeated string.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTH, ANCHOR = 50, 24
WINDOWS = LENGTH - ANCHOR + 1
BLOCK_BYTES = 4 << 20
SLICE = 1 << 20
CHUNK = 1 << 20
HITS = 1 << 15
BASE = 0x9E3779B97F4A7C15


def powers(base: int) -> np.ndarray:
    out = np.full(SLICE + LENGTH + 1, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


POWERS, INVERSES = powers(BASE), powers(pow(BASE, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def contexts(data: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with one anchor, within documents that end at ``ends``.

    Returns each run's start, number of strings (32 at most), anchor and hash of its bytes.
    """
    crossing = np.zeros(len(data) + 1, np.int32)
    np.add.at(crossing, np.maximum(np.append(0, ends[:-1]), ends - LENGTH + 1), 1)
    np.add.at(crossing, ends, -1)
    inside = np.cumsum(crossing[:-1]) == 0
    found = [tuple(np.zeros(0, t) for t in (int, int, np.uint64, np.uint64))]
    for at in range(0, max(0, len(data) - LENGTH + 1), SLICE):
        part = np.frombuffer(data, np.uint8, min(SLICE + LENGTH - 1, len(data) - at), at).astype(np.uint64)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part + np.uint64(1)) * POWERS[: len(part)], out=sums[1:])
        low = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * INVERSES[: len(part) - ANCHOR + 1])
        size = 1
        while size < WINDOWS:
            step = min(size, WINDOWS - size)
            low = np.minimum(low[:-step], low[step:])
            size += step
        whole = np.flatnonzero(inside[at : at + len(low)])
        if not len(whole):
            continue
        least = low[whole]
        begin = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (np.diff(whole) > 1)))
        start, count = whole[begin], np.diff(np.append(begin, len(whole)))
        if count.max() > 32:
            pieces = (count + 31) // 32
            nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start, end = np.repeat(start, pieces) + 32 * nth, np.repeat(start + count, pieces)
            count = np.minimum(32, end - start)
        end = start + count + LENGTH - 1
        found.append((start + at, count, low[start], mix((sums[end] - sums[start]) * INVERSES[start] + count.astype(np.uint64))))
    return tuple(map(np.concatenate, zip(*found)))


def read_block(docs: pd.DataFrame):
    """A block's documents in the order of their keys: keys, joined text, ends, and the contexts with the document of each."""
    docs = docs.sort_values("key", kind="stable")
    data = [(text or "").encode() for text in docs["text"]]
    ends, data = np.cumsum([*map(len, data)]), b"".join(data)
    start, count, anchor, hashed = contexts(data, ends)
    return docs["key"].to_numpy(), data, ends, start, count, anchor, hashed, np.searchsorted(ends, start, "right")


def short(anchor: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of an anchor and its 32-bit name there."""
    return (anchor % np.uint64(buckets)).astype(np.int64), (mix(anchor) >> np.uint64(32)).astype(np.uint32)


def parts(values: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """The bytes of consecutive parts of an array, each up to its end."""
    data, ends = values.tobytes(), (ends * values.itemsize).tolist()
    return [data[start:end] for start, end in zip([0, *ends], ends)]


def joined(column: pd.Series, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The arrays of a column of bytes one after another, and the end of each."""
    return np.frombuffer(b"".join(column), kind), np.cumsum(column.map(len).to_numpy(np.int64)) // np.dtype(kind).itemsize


def list_anchors(docs: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """Anchors of a block per bucket: those of one document and those of several."""
    _, _, _, _, _, anchor, _, doc = read_block(docs)
    if not len(anchor):
        return pd.DataFrame(columns=["bucket", "block", "single", "several"])
    bucket, name = short(anchor, buckets)
    whole = (bucket.astype(np.uint64) << np.uint64(32)) | name
    order = np.argsort(whole)
    whole, doc = whole[order], doc[order]
    start = np.flatnonzero(np.append(True, whole[1:] != whole[:-1]))
    several = np.minimum.reduceat(doc, start) != np.maximum.reduceat(doc, start)
    bucket, name = (whole[start] >> np.uint64(32)).astype(np.int64), whole[start].astype(np.uint32)
    ends = np.append(np.flatnonzero(np.diff(bucket)) + 1, len(bucket))
    until = np.append(0, np.cumsum(several))[ends]
    return pd.DataFrame({"bucket": bucket[ends - 1], "block": docs["block"].iloc[0], "single": parts(name[~several], ends - until), "several": parts(name[several], until)})


def shared_anchors(rows: pd.DataFrame) -> pd.DataFrame:
    """For each block, the anchors of a bucket that stand in more than one document."""
    single, ends = joined(rows["single"], np.uint32)
    several, several_ends = joined(rows["several"], np.uint32)
    _, which = np.unique(np.concatenate([single, several]), return_inverse=True)
    # An anchor of several documents of a block is shared whatever the other blocks hold.
    times = np.bincount(which) + np.bincount(which[len(single) :], minlength=which.max() + 1)
    kept = times[which[: len(single)]] > 1
    ones = parts(single[kept], np.append(0, np.cumsum(kept))[ends])
    return pd.DataFrame({"bucket": rows["bucket"], "block": rows["block"], "shared": [one + more for one, more in zip(ones, parts(several, several_ends))]})


def shared_contexts(docs: pd.DataFrame, shared: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """Distinct contexts of a block's shared anchors per bucket, each with its first document."""
    columns = ["bucket", "block", "name", "hash", "first", "count", "data"]
    if docs.empty or shared.empty:
        return pd.DataFrame(columns=columns)
    key, data, _, start, count, anchor, hashed, doc = read_block(docs)
    bucket, name = short(anchor, buckets)
    names, ends = joined(shared["shared"], np.uint32)
    known = (np.repeat(shared["bucket"].to_numpy(np.uint64), np.diff(ends, prepend=0)) << np.uint64(32)) | names
    chosen = np.flatnonzero(np.isin((bucket.astype(np.uint64) << np.uint64(32)) | name, known))
    chosen = chosen[np.unique(hashed[chosen], return_index=True)[1]]
    if not len(chosen):
        return pd.DataFrame(columns=columns)
    at = chosen[np.argsort(bucket[chosen], kind="stable")]
    ends = np.append(np.flatnonzero(np.diff(bucket[at])) + 1, len(at))
    size = count[at] + LENGTH - 1
    text = b"".join([data[s : s + n] for s, n in zip(start[at].tolist(), size.tolist())])
    values = [name[at], hashed[at], key[doc[at]].astype(np.int64), count[at].astype(np.uint8)]
    rows = [bucket[at[ends - 1]], docs["block"].iloc[0], *[parts(v, ends) for v in values], parts(np.frombuffer(text, np.uint8), np.cumsum(size)[ends - 1])]
    return pd.DataFrame(dict(zip(columns, rows)))


def repeated_strings(text: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order of ``text`` and the number of each row's interval of equal ``length``-byte prefixes."""
    n = len(text)
    rank, depth = text.astype(np.int64) + 1, 1
    while True:
        ahead = np.zeros(n, np.int64)
        ahead[: max(0, n - depth)] = rank[depth:]
        if n + 257 < 1 << 21:  # both ranks and the place fit one number, whose sort is much faster
            packed = np.sort((rank << 42) | (ahead << 21) | np.arange(n))
            order, pair = packed & ((1 << 21) - 1), packed >> 21
        else:
            pair = rank * (n + 257) + ahead
            order = np.argsort(pair, kind="stable")
            pair = pair[order]
        rank[order] = np.cumsum(np.append(True, pair[1:] != pair[:-1]))
        depth *= 2
        if depth >= length:
            break
    row = np.empty(n, np.int64)
    row[order] = np.arange(n)
    # Row of the suffix some bytes shorter: backward steps of the transform, seen from their target.
    row = np.append(row, np.full(length, n)).astype(np.int32)
    first = text[order]
    same, level = np.flatnonzero(first[1:] == first[:-1]) + 1, 1
    while level < length:
        step = min(level, length - level)
        starts = np.ones(n + 1, bool)
        starts[same] = False
        interval = np.cumsum(starts, dtype=np.int32)
        same = same[interval[row[order[same] + step]] == interval[row[order[same - 1] + step]]]
        level += step
    starts = np.ones(n, bool)
    starts[same] = False
    return order, np.cumsum(starts) - 1


def earliest(text: np.ndarray, count: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each string of each context in ``text``, the first document of all contexts that hold it."""
    size = count + LENGTH - 1
    doc = np.full(len(text), np.iinfo(np.int64).max)
    places = spread(np.cumsum(size) - size, count)
    doc[places] = np.repeat(first, count)
    order, interval = repeated_strings(text)
    least = np.full(interval[-1] + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, interval, doc[order])
    found = np.empty(len(text), np.int64)
    found[order] = least[interval]
    return found[places]


def spread(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The places begin, begin + 1, ... of ``count`` strings, for one context after another."""
    return np.arange(count.sum()) + np.repeat(begin - (np.cumsum(count) - count), count)


def strings_seen_before(rows: pd.DataFrame) -> pd.DataFrame:
    """For each block, its contexts with strings that start in a document before the block's own first one."""
    hashes, ends = joined(rows["hash"], np.uint64)
    name, first = joined(rows["name"], np.uint32)[0], joined(rows["first"], np.int64)[0]
    count, text = joined(rows["count"], np.uint8)[0].astype(np.int64), joined(rows["data"], np.uint8)[0]
    size = count + LENGTH - 1
    begin = np.cumsum(size) - size
    _, one, which = np.unique(hashes, return_index=True, return_inverse=True)
    least = np.full(len(one), np.iinfo(np.int64).max)
    np.minimum.at(least, which, first)
    # All strings of an anchor with one context start where that context does.
    every = (np.uint64(1) << count.astype(np.uint64)) - np.uint64(1)
    bits = np.where(least[which] < first, every, np.uint64(0))
    order = np.argsort(name[one], kind="stable")
    names = name[one[order]]
    several = np.append(False, names[1:] == names[:-1])
    several[:-1] |= several[1:]
    order, names = order[several], names[several]
    if len(order):
        part = one[order]
        # Anchors stay whole within a chunk of contexts.
        chunk = (np.cumsum(size[part]) // CHUNK)[np.searchsorted(names, names)]
        edges = np.flatnonzero(np.diff(chunk, prepend=-1, append=-1))
        before = []
        for a, b in zip(edges[:-1], edges[1:]):
            at = part[a:b]
            before.append(earliest(text[spread(begin[at], size[at])], count[at], least[order[a:b]]))
        # Where the strings of each distinct context begin among those just looked up.
        found = np.full(len(one), -1)
        found[order] = np.cumsum(count[part]) - count[part]
        places = np.flatnonzero(found[which] >= 0)
        many = count[places]
        strings = np.concatenate(before)[spread(found[which[places]], many)]
        starts = np.cumsum(many) - many
        offset = spread(np.zeros(len(many), np.int64), many).astype(np.uint64)
        bits[places] = np.add.reduceat((strings < np.repeat(first[places], many)).astype(np.uint64) << offset, starts)
    seen = bits > 0
    ends = np.append(0, np.cumsum(seen))[ends]
    return pd.DataFrame({"block": rows["block"], "bucket": rows["bucket"], "hash": parts(hashes[seen], ends), "bits": parts(bits[seen], ends)})


def cut_repeats(docs: pd.DataFrame, seen: pd.DataFrame) -> pd.DataFrame:
    """The removed spans and the remaining bytes of a block's documents."""
    columns = ["key", "n_bytes", "starts", "ends", "kept"]
    if docs.empty:
        return pd.DataFrame(columns=columns)
    key, data, ends, start, count, _, hashed, doc = read_block(docs)
    known, bits = (joined(seen[c], np.uint64)[0] for c in ("hash", "bits"))
    order = np.argsort(known)
    known, bits = np.append(known[order], np.uint64(0)), np.append(bits[order], np.uint64(0))
    at = np.searchsorted(known[:-1], hashed)
    removed = np.where(known[at] == hashed, bits[at], np.uint64(0))
    # A context that an earlier document of the block holds too is seen before as a whole.
    order = np.argsort(hashed)
    begin = np.flatnonzero(np.append(True, hashed[order[1:]] != hashed[order[:-1]])[: len(order)])
    if len(begin):
        earliest_doc = np.repeat(np.minimum.reduceat(doc[order], begin), np.diff(np.append(begin, len(order))))
        removed[order[earliest_doc < doc[order]]] = np.uint64(0xFFFFFFFF)
    hit = np.flatnonzero(removed)
    change, offset = np.zeros(len(data) + 1, np.int32), np.arange(32)
    for at in np.split(hit, range(HITS, len(hit), HITS)):
        bit = (removed[at][:, None] >> offset.astype(np.uint64)) & np.uint64(1)
        places = (start[at][:, None] + offset)[(offset < count[at][:, None]) & bit.astype(bool)]
        np.add.at(change, places, 1)
        np.add.at(change, places + LENGTH, -1)
    covered = np.cumsum(change[:-1]) > 0
    begins = np.append(0, ends[:-1])
    edge = np.zeros(len(data) + 1, bool)
    edge[begins], edge[ends] = True, True
    edge[1:-1] |= covered[1:] != covered[:-1]
    edge = np.flatnonzero(edge)
    # Between two edges all bytes are removed or all are kept.
    cut = np.flatnonzero(covered[edge[:-1]])
    span_doc = np.searchsorted(ends, edge[cut], "right")
    places = np.searchsorted(span_doc, np.arange(1, len(key)))
    starts, stops = (np.split(edge[at] - begins[span_doc], places) for at in (cut, cut + 1))
    kept = parts(np.frombuffer(data, np.uint8)[~covered], np.append(0, np.cumsum(~covered))[ends])
    return pd.DataFrame(dict(zip(columns, [key, ends - begins, starts, stops, kept])))


def without_repeats(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents without the bytes of 50-byte strings that also start in a document with a smaller key.

    Returns ``key``, ``n_bytes``, the removed spans (``starts``, ``ends``, in bytes) and the
    remaining bytes, ``kept``. Strings are judged on the input and never cross documents. A
    null text counts as empty; texts under 50 bytes stay whole. Keys must be unique; a
    null key counts as the largest.
    """
    size = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    last = (1 << 63) - 1
    docs = df.select(F.coalesce(F.col(key).cast("long"), F.lit(last)).alias("key"), F.col(text).alias("text"))
    docs = docs.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks)))
    by_block = lambda frame: frame.groupBy("block")
    anchors = by_block(docs).applyInPandas(lambda d: list_anchors(d, blocks), "bucket long, block long, single binary, several binary")
    shared = anchors.groupBy("bucket").applyInPandas(shared_anchors, "bucket long, block long, shared binary")
    found = by_block(docs).cogroup(by_block(shared)).applyInPandas(
        lambda d, s: shared_contexts(d, s, blocks),
        "bucket long, block long, name binary, hash binary, first binary, count binary, data binary",
    )
    seen = found.groupBy("bucket").applyInPandas(strings_seen_before, "block long, bucket long, hash binary, bits binary")
    cut = by_block(docs).cogroup(by_block(seen)).applyInPandas(
        cut_repeats, "key long, n_bytes long, starts array<long>, ends array<long>, kept binary"
    )
    return cut.select(F.nullif("key", F.lit(last)).alias(key), "n_bytes", "starts", "ends", "kept")
