"""Hard negatives, collocations and fingerprints against plain versions, on small made-up rows."""

import collections
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from market_mart.llm import collocations, hard_negatives, spots

VECTORS = "vec_id long, label int, embedding array<float>, score string, anchor string"
TEXTS = "text string, lang string, phrase string, n string"


@pytest.mark.parametrize("rows, inner, columns", [(1, 1, 1), (40, 64, 90), (33, 35, 37), (129, 66, 71)])
def test_recursive_product_equals_plain_product(rows, inner, columns):
    rng = np.random.default_rng(rows)
    left, right = rng.integers(-(2**28), 2**28, (rows, inner)), rng.integers(-(2**28), 2**28, (inner, columns))
    assert (hard_negatives.strassen(left, right) == left @ right).all()


def plain_negatives(vectors: dict[int, tuple[int, list[int]]]) -> list[tuple]:
    found = []
    for anchor, (label, vector) in vectors.items():
        if anchor % 10:
            continue
        scores = {key: sum(a * b for a, b in zip(vector, other)) for key, (_, other) in vectors.items()}
        best = sorted(scores, key=lambda key: (-scores[key], key))
        for positive in [key for key in best if key != anchor and vectors[key][0] == label][:5]:
            high, low = 95 * scores[positive], 50 * scores[positive]
            window = [key for key in best if vectors[key][0] != label and low <= 100 * scores[key] <= high]
            found += [(anchor, positive, i + 1, key, scores[positive], scores[key]) for i, key in enumerate(window[:3])]
    return found


def test_hard_negatives_equal_all_scores(spark, monkeypatch):
    """Several tiles, ties, repeated vectors and rows, shorter and empty vectors, and rows that take no part."""
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", 40)
    rng = random.Random(3)
    vectors = {i: (i % 3, [rng.randint(-2, 6) for _ in range(rng.choice([4, 4, 4, 3, 0]))]) for i in range(150)}
    rows = [(i, label, [x / 256 for x in vector], "x", "y") for i, (label, vector) in vectors.items()]
    odd = [(200, 1, None), (210, None, [1.0]), (220, 1, [1.0, None]), (230, 1, [float("nan")]), (240, 1, [float("inf")]), (None, 1, [1.0])]
    df = spark.createDataFrame(rows + rows[:20] + [(*row, None, None) for row in odd], VECTORS)
    found = hard_negatives.hard_negatives(df, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(plain_negatives(vectors))
    assert hard_negatives.hard_negatives(df.limit(0), F.lit(True)).count() == 0


def test_hard_negatives_of_very_large_components(spark):
    rows = [(0, 1, [2.0**20]), (1, 1, [2.0**21]), (2, 2, [1.5 * 2**20]), (3, 2, [1e300]), (4, 1, [-1e300])]
    df = spark.createDataFrame([(*row, None, None) for row in rows], VECTORS)
    found = hard_negatives.hard_negatives(df, F.col("vec_id") == 0).collect()
    assert [(r["positive_id"], r["negative_id"], r["positive_score"], r["negative_score"]) for r in found] == [(1, 2, 2**57, 3 * 2**55)]


def plain_collocations(rows: list[tuple]) -> set[tuple]:
    counts, totals, found = collections.defaultdict(collections.Counter), collections.Counter(), set()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = tuple(re.findall("[^\x20\x09]+", piece))
            totals[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(words[i : i + n] for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        often = {phrase: a for phrase, a in f.items() if a >= 30 and len(phrase) > 1}
        ranked = []
        for phrase, a in often.items():
            longer = [b for other, b in often.items() if len(other) > len(phrase) and phrase in {other[i : i + len(phrase)] for i in range(len(other))}]
            if 100 * max(longer, default=0) < 80 * a:
                score, k = min((2_000_000 * a // (f[phrase[:k]] + f[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:2000], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return found


def test_collocations_equal_counts_of_all_phrases(spark, monkeypatch):
    """Pieces, tabs, letters beyond ASCII, repeated rows, one word again and again, nulls, and texts over several reads."""
    monkeypatch.setattr(collocations, "BYTES_AT_ONCE", 2000)
    rng = random.Random(5)
    words = ["New", "york", "CITY", "Ünder", "ünder", "tea", "a", "b c", "x|y"]
    text = lambda: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\r\n"]) for _ in range(rng.randint(0, 90)))
    rows = [(text(), rng.choice(["en", "en", "de", None, ""])) for _ in range(900)]
    rows += [("new york city hall " * 60, "en")] * 3 + [("no " * 500, "nl"), (None, "en"), ("", None), (None, None), ("rare", "fi")]
    df = spark.createDataFrame([(*row, "extra", None) for row in rows], TEXTS).repartition(7)
    found = set(map(tuple, collocations.collocations(df).collect()))
    assert found == plain_collocations(rows) and len(found) > 50
    assert collocations.collocations(df.limit(0)).count() == 0


def test_fingerprints_tell_edited_from_other_texts(spark):
    rng = random.Random(9)
    word = lambda: rng.choice(["the", "of", "a"]) if rng.random() < 0.4 else "".join(rng.choices("abcdefghij", k=6))
    texts = [" ".join(word() for _ in range(300)) for _ in range(30)]
    rows = [(text, text[: len(text) * 2 // 3] + other[: len(text) // 3], other) for text, other in itertools.pairwise(texts)]
    own, edited, other = (spots.fingerprint(F.col(name)) for name in ("own", "edited", "other"))
    df = spark.createDataFrame(rows, "own string, edited string, other string")
    for near, far in df.select(spots.likeness(own, edited), spots.likeness(own, other)).collect():
        assert 0.4 < near < 0.6 and far == 0


def test_fingerprints_of_odd_texts(spark):
    texts = [None, "", " .|", "Word", "word!", "keine bekannten Wörter " * 5000, "日本語のテキスト", "the " * 3000]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = [r[0] for r in df.orderBy("id").select(spots.fingerprint(F.col("text"))).collect()]
    assert found[:3] == ["", "", ""] and found[3] == found[4] != "" and all(found[3:])
    pairs = spark.createDataFrame([(a, b) for a in found for b in found] + [(None, "")], "a string, b string")
    for a, b, share in pairs.select("a", "b", spots.likeness(F.col("a"), F.col("b"))).collect():
        assert share == 1 if (a or "") == (b or "") else 0 <= share < 1


def test_phrase_counts_travel_packed_and_are_summed():
    rng = np.random.default_rng(5)
    hashes, counts = rng.integers(0, 1 << 32, 400_000, np.uint64), rng.integers(1, 4, 400_000).astype(np.uint64)
    twice = np.concatenate([hashes, hashes[:1000]]) << np.uint64(32) | np.concatenate([counts, counts[:1000]])
    batch = collocations.packed(twice)
    expected = collections.Counter()
    for entry in twice.tolist():
        expected[entry >> 32] += entry & 0xFFFFFFFF
    rows = batch.column("entries").to_pylist()
    assert {e >> 32: e & 0xFFFFFFFF for row in rows for e in collocations.unpacked(row).tolist()} == expected
    assert len(rows) <= 1 << collocations.PART_BITS
    # A hash alone has four bytes.
    assert len(pa.compress(b"".join(rows), "lz4", asbytes=True)) < 4 * len(expected)
    assert len(collocations.packed(twice[:0])) == 0
