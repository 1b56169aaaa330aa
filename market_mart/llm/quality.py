"""Text quality: logistic regression on hashed word n-grams, trained by FTRL-proximal updates."""

import re
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from market_mart.llm.batches import row_lists

TOKEN = re.compile(r"\w+|[^\w\s]+")
BUCKETS = 1 << 18
# Labelled documents the model is fitted on at most; more labels are sampled by hash.
TRAINING_DOCS = 20_000
EPOCHS, ALPHA, BETA, L1, L2 = 6, 3.0, 1.0, 0.02, 0.0
# Buckets 1 to 10 tell which share of a text's word pairs came before in it.
REPEAT_LEVELS = 10


def features(texts: list) -> list[np.ndarray]:
    """Distinct buckets of each text's words, punctuation runs and pairs of neighbours.

    Bucket 0 is the bias; one of the next ten stands for how much the text repeats itself.
    """
    tokens = [TOKEN.findall(text or "") for text in texts]
    flat = np.fromiter(chain.from_iterable(tokens), object, sum(map(len, tokens)))
    hashes = pd.util.hash_array(flat, categorize=False) if len(flat) else np.zeros(0, np.uint64)
    rows, end = [], 0
    for words in tokens:
        one = hashes[end : end + len(words)]
        end += len(words)
        two = one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:]
        pairs = np.unique(two)
        found = np.unique(np.concatenate([one, pairs]) >> np.uint64(46)).astype(np.int32)
        repeats = 1 + int((REPEAT_LEVELS - 1) * (1 - len(pairs) / max(1, len(two))))
        rows.append(np.concatenate([np.array([0, repeats], np.int32), found[found > REPEAT_LEVELS]]))
    return rows


def train_ftrl(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Weights per bucket after some passes of per-coordinate follow-the-regularised-leader updates."""
    z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            at, value = rows[i], 1 / np.sqrt(len(rows[i]))
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w.sum() * value, -30, 30))) - labels[i]) * value
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / ALPHA * w
            n[at] += gradient**2
    return weights(np.arange(BUCKETS)).astype(np.float32)


def fit(labelled: DataFrame, key: str, text: str, label: str, max_docs: int = TRAINING_DOCS) -> np.ndarray:
    """Train on about ``max_docs`` rows at most, chosen by a hash of ``key``; null labels are left out.

    The features are computed in parallel and the bounded sample meets in one task. Without
    labelled rows all weights are 0, so every score is 0.5.
    """
    labelled = labelled.where(F.col(label).isNotNull())
    share = min(1.0, max_docs / max(1, labelled.count()))

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def buckets(texts: pa.Array) -> pa.Array:
        return pa.array(chain.from_iterable(map(features, row_lists(texts))), pa.list_(pa.int32()))

    def train(sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.sort_values("key")
        w = train_ftrl(list(sample["features"]), sample["label"].to_numpy(float))
        at = np.flatnonzero(w)
        return pd.DataFrame({"bucket": at, "weight": w[at]})

    sample = labelled.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(share * 1_000_000)).select(
        F.col(key).alias("key"), F.col(label).cast("double").alias("label"), buckets(F.col(text)).alias("features"), F.lit(0).alias("model")
    )
    found = sample.groupBy("model").applyInPandas(train, "bucket int, weight float").toPandas()
    model = np.zeros(BUCKETS, np.float32)
    model[found["bucket"].to_numpy(int)] = found["weight"]
    return model


def score(text: Column, model: np.ndarray) -> Column:
    """Probability of label 1 for each text; null counts as empty, and an empty text has no features but the bias and its share of repeated pairs."""

    @F.arrow_udf(T.DoubleType())
    def scores(texts: pa.Array) -> pa.Array:
        out = []
        for rows in row_lists(texts):
            out += [float(model[at].sum(dtype=float) / np.sqrt(len(at))) for at in features(rows)]
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(out, float), -30, 30))))

    return scores(text)
