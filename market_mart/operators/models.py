"""Model columns of the daily fact: next-day sentiment classifier and market anomaly forest.

Next-day sentiment: an MLlib ``Pipeline`` (indexer, assembler, random forest of
100 trees of depth 5) trained on today's market features and score to predict
tomorrow's band. The train/test split hashes the natural key with the seed, so
it never depends on partitioning or row order.

Market anomalies: an isolation forest (Liu, Ting and Zhou, ICDM 2008), which
MLlib lacks. Every tree samples up to 256 of all rows, those with the smallest seeded
hashes of tree and key, and is grown by ``applyInPandas`` (one task per tree). The
forest is a few thousand nodes, so it is collected and broadcast, and every row is
scored once, in Arrow batches by ``mapInPandas``. Rows scoring above the 99th
percentile (``percentile_approx``, a bounded sketch) are flagged.
"""

from __future__ import annotations

import logging
import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from market_mart.session import work_dir

log = logging.getLogger(__name__)

# The tree-growing and scoring functions run in Python workers. Pickling this
# module's functions by value ships them with the task, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MARKET_FEATURES = ("daily_return", "volatility_7d", "rsi_14", "volume_zscore")
SENTIMENT_FEATURES = (*MARKET_FEATURES, "fng_value")
UNKNOWN_LABEL = "unknown"
SEED = 42


# ---------------------------------------------------------------- next-day sentiment


def next_day_label(d: DataFrame) -> DataFrame:
    """Band of the asset's next existing day (NULL on its last day or when that day has no score)."""
    w = Window.partitionBy("asset_key").orderBy("date_key")
    return d.select(
        "asset_key",
        "date_key",
        "fng_classification",
        F.lead("fng_classification").over(w).alias("target_fng_tomorrow"),
    )


def training_set(d: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Training rows: market features, today's score and tomorrow's band.

    The target is computed on all rows first; rows lacking the target, return,
    volatility or RSI are dropped afterwards. ``also`` names further columns to keep,
    among them ``target_date_key``, the day that gave the target.
    """
    w = Window.partitionBy("asset_key").orderBy("date_key")
    df = d.withColumn("target_fng_tomorrow", F.lead("fng_classification").over(w))
    if "target_date_key" in also:
        df = df.withColumn("target_date_key", F.lead("date_key").over(w))
    df = df.dropna(subset=["target_fng_tomorrow", "daily_return", "volatility_7d", "rsi_14"])
    return df.select(
        "asset_key",
        "date_key",
        *[F.col(c).cast("double").alias(c) for c in SENTIMENT_FEATURES],
        "target_fng_tomorrow",
        *also,
    )


def split_key_hash(seed: int = SEED) -> F.Column:
    """A seeded 64-bit hash of the natural key."""
    return F.xxhash64(F.lit(seed), F.col("asset_key"), F.col("date_key"))


def train_test_split(rows: DataFrame, test_share: float = 0.2, seed: int = SEED) -> DataFrame:
    """Mark ``is_test`` on the rows whose seeded key hash lies in the lowest ``test_share`` of all hashes.

    A row's side depends on its own key alone. Only if no row falls below the cut, the one
    with the smallest hash is the test side.
    """
    hashed = rows.withColumn("_h", split_key_hash(seed))
    cut = int(test_share * 2**64) - 2**63
    least = hashed.agg(F.min("_h")).first()[0]
    return hashed.withColumn("is_test", F.col("_h") <= F.lit(cut if least is None else max(cut, least))).drop("_h")


def sentiment_pipeline(seed: int = SEED):
    """The unfitted pipeline: label indexer, feature assembler and random forest."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import StringIndexer, VectorAssembler

    indexer = StringIndexer(inputCol="target_fng_tomorrow", outputCol="label", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=list(SENTIMENT_FEATURES), outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(
        numTrees=100, maxDepth=5, seed=seed, featureSubsetStrategy="sqrt", labelCol="label", featuresCol="features"
    )
    return Pipeline(stages=[indexer, assembler, forest])


def fill_features(df: DataFrame, fill: float = 0.0) -> DataFrame:
    """Missing feature values read as ``fill``."""
    return df.fillna(fill, subset=list(SENTIMENT_FEATURES))


def train_sentiment_model(split: DataFrame, model_path: str, seed: int = SEED) -> DataFrame:
    """Fit on the train side, save the model, and report sizes and hold-out accuracy (one row).

    Without a training row nothing is saved.
    """
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    spark = split.sparkSession
    split = fill_features(split)
    train = split.where(~F.col("is_test"))
    test = split.where(F.col("is_test"))
    n_train, n_test = train.count(), test.count()
    if n_train + n_test < 100:
        log.warning("only %d training rows for the next-day sentiment model", n_train + n_test)
    if n_train == 0:
        log.error("no training row for the next-day sentiment model: none is saved")
        return spark.createDataFrame([(0, n_test, 0, None)], "n_train bigint, n_test bigint, n_classes int, accuracy double")
    model = sentiment_pipeline(seed).fit(train)
    model.write().overwrite().save(model_path)
    labels = model.stages[0].labelsArray[0]
    accuracy = None
    if n_test:
        scored = model.transform(test)
        accuracy = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(scored)
        log.info("next-day sentiment hold-out accuracy %.4f", accuracy)
    return spark.createDataFrame(
        [(n_train, n_test, len(labels), accuracy)], "n_train bigint, n_test bigint, n_classes int, accuracy double"
    )


BACKTEST_SCHEMA = "year int, quarter int, n_train bigint, n_test bigint, accuracy double, persistence_accuracy double"


def backtest(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Accuracy of the next-day forest per calendar quarter, fitted only on what was known before it.

    ``rows`` is a written training set with ``target_date_key`` and ``fng_classification``. A row
    trains the quarters that begin after the day of its target. ``persistence_accuracy`` is what
    repeating today's band would have reached. Quarters without a training row are left out.
    The loop runs over the quarters of the history, whose number doesn't grow with the assets.
    """
    spark = rows.sparkSession
    rows = fill_features(rows)
    month = (F.col("date_key") / 100).cast("int") % 100
    rows = rows.withColumns({"year": (F.col("date_key") / 10000).cast("int"), "quarter": F.ceil(month / 3).cast("int")})
    repeated = F.coalesce(F.col("fng_classification") == F.col("target_fng_tomorrow"), F.lit(False))
    quarters = rows.groupBy("year", "quarter").agg(F.count("*").alias("n"), F.avg(repeated.cast("double")).alias("repeated"))
    found = []
    for q in quarters.orderBy("year", "quarter").collect():
        train = rows.where(F.col("target_date_key") < q.year * 10000 + (q.quarter * 3 - 2) * 100 + 1)
        n_train = train.count()
        if n_train:
            test = rows.where((F.col("year") == q.year) & (F.col("quarter") == q.quarter))
            scored = sentiment_pipeline(seed).fit(train).transform(test)
            accuracy = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
            found.append((q.year, q.quarter, n_train, q.n, accuracy, q.repeated))
    return spark.createDataFrame(found, BACKTEST_SCHEMA)


def predict_next_day(d: DataFrame, model_path: str | None) -> DataFrame:
    """``d`` with the predicted next-day band; 'unknown' without a model or when scoring fails.

    The model reads its features with missing values as 0; the rows keep their own
    values, since the filled copies are scored under the feature names and the
    originals restored afterwards.
    """
    from pyspark.ml import PipelineModel
    from pyspark.ml.feature import IndexToString

    column = "predicted_fng_label_tomorrow"
    base = d.drop(column) if column in d.columns else d
    unknown = base.withColumn(column, F.lit(UNKNOWN_LABEL))
    if model_path is None:
        return unknown
    try:
        model = PipelineModel.load(model_path)
        labels = list(model.stages[0].labelsArray[0])
        kept = {c: f"_keep_{c}" for c in (*SENTIMENT_FEATURES, "target_fng_tomorrow") if c in base.columns}
        frame = base
        for c, k in kept.items():
            frame = frame.withColumnRenamed(c, k)
        frame = frame.select(
            "*",
            *[F.coalesce(F.col(f"_keep_{c}" if c in kept else c).cast("double"), F.lit(0.0)).alias(c)
              for c in SENTIMENT_FEATURES],
            F.lit(None).cast("string").alias("target_fng_tomorrow"),
        )
        scored = IndexToString(inputCol="prediction", outputCol=column, labels=labels).transform(model.transform(frame))
        scored = scored.drop(*SENTIMENT_FEATURES, "target_fng_tomorrow", "label", "features", "rawPrediction",
                             "probability", "prediction")
        for c, k in kept.items():
            scored = scored.withColumnRenamed(k, c)
        return scored.select(*base.columns, column)
    except Exception as err:  # a broken or incompatible model leaves every row unknown
        log.error("next-day sentiment scoring failed: %s", err)
        return unknown


# ---------------------------------------------------------------- isolation forest

N_TREES = 100
SAMPLE_SIZE = 256
# Rows ranked per row that a tree samples: with twice as many expected below the cut, fewer
# than a whole sample of 256 has a probability below 1e-30.
RANKED_PER_SAMPLED = 2

_NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree", T.IntegerType()),
        T.StructField("node", T.IntegerType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left", T.IntegerType()),
        T.StructField("right", T.IntegerType()),
        T.StructField("size", T.IntegerType()),
        T.StructField("n_sample", T.IntegerType()),
    ]
)


def average_path(n: float) -> float:
    """c(n): mean path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + 0.5772156649015329) - 2.0 * (n - 1.0) / n


def _grow_tree(pdf: pd.DataFrame, seed: int, n_features: int) -> pd.DataFrame:
    """Grow one isolation tree from its sample (one group of ``applyInPandas``)."""
    pdf = pdf.sort_values(["asset_key", "date_key"])
    tree = int(pdf["tree"].iloc[0])
    x = pdf[[f"_f{i}" for i in range(n_features)]].to_numpy(dtype="float64")
    rng = np.random.default_rng([seed, tree])
    limit = int(math.ceil(math.log2(max(len(x), 2))))
    nodes: list[list] = []

    def grow(rows: np.ndarray, depth: int) -> int:
        idx = len(nodes)
        nodes.append([tree, idx, -1, 0.0, -1, -1, len(rows), len(x)])
        if depth >= limit or len(rows) <= 1:
            return idx
        lo, hi = rows.min(axis=0), rows.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            return idx
        f = int(rng.choice(usable))
        t = float(rng.uniform(lo[f], hi[f]))
        mask = rows[:, f] < t
        nodes[idx][2], nodes[idx][3] = f, t
        nodes[idx][4] = grow(rows[mask], depth + 1)
        nodes[idx][5] = grow(rows[~mask], depth + 1)
        return idx

    grow(x, 0)
    return pd.DataFrame(nodes, columns=[f.name for f in _NODE_SCHEMA.fields])


def _score_batches(forest, n_features: int):
    """A ``mapInPandas`` function appending the isolation score to every row of a batch."""

    def score(batches):
        f = forest.value
        feature, threshold, left, right = f["feature"], f["threshold"], f["left"], f["right"]
        feature_columns = [f"_f{i}" for i in range(n_features)]
        for pdf in batches:
            x = pdf[feature_columns].to_numpy(dtype="float64")
            total = np.zeros(len(x))
            rows = np.arange(len(x))
            for t in range(feature.shape[0]):
                node = np.zeros(len(x), dtype=np.int64)
                depth = np.zeros(len(x))
                for _ in range(feature.shape[1]):
                    feat = feature[t, node]
                    inner = feat >= 0
                    if not inner.any():
                        break
                    go_left = x[rows, np.maximum(feat, 0)] < threshold[t, node]
                    node = np.where(inner, np.where(go_left, left[t, node], right[t, node]), node)
                    depth = depth + inner
                total += depth + f["leaf_adjust"][t, node]
            out = pdf.drop(columns=feature_columns)
            out["anomaly_score"] = np.power(2.0, -(total / feature.shape[0]) / f["norm"])
            yield out

    return score


def isolation_scores(d: DataFrame, seed: int = SEED, n_trees: int = N_TREES, sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """Every row of ``d`` with its isolation-forest score (0-1, higher is more isolated).

    Rows keep all their columns, so the score is attached without a join back.
    """
    spark: SparkSession = d.sparkSession
    n_features = len(MARKET_FEATURES)
    feats = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"_f{i}") for i, c in enumerate(MARKET_FEATURES)]
    rows = d.select("*", *feats)
    out_schema = T.StructType(d.schema.fields + [T.StructField("anomaly_score", T.DoubleType())])
    n_rows = rows.count()
    if n_rows == 0:
        return spark.createDataFrame([], out_schema)
    n_sample = min(sample_size, n_rows)
    # Only hashes below the cut can be among a tree's smallest, so few rows reach the ranking.
    share = min(1.0, n_sample * RANKED_PER_SAMPLED / n_rows)
    cut = min(int(share * 2**64) - 2**63, 2**63 - 1)
    keyed = rows.select("asset_key", "date_key", *[f"_f{i}" for i in range(n_features)])
    drawn = keyed.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))).alias("tree"))
    drawn = drawn.withColumn("_h", F.xxhash64(F.lit(seed), "tree", "asset_key", "date_key")).where(F.col("_h") <= F.lit(cut))
    rank = F.row_number().over(Window.partitionBy("tree").orderBy("_h", "asset_key", "date_key"))
    samples = drawn.withColumn("_r", rank).where(F.col("_r") <= n_sample).drop("_r", "_h")
    nodes = samples.groupBy("tree").applyInPandas(lambda p: _grow_tree(p, seed, n_features), _NODE_SCHEMA)
    forest = _pack_forest(nodes.toPandas(), n_trees)
    handle = spark.sparkContext.broadcast(forest)
    return rows.mapInPandas(_score_batches(handle, n_features), out_schema)


def _pack_forest(nodes: pd.DataFrame, n_trees: int) -> dict:
    width = int(nodes["node"].max()) + 1
    shape = (n_trees, width)
    feature = np.full(shape, -1, dtype=np.int64)
    threshold = np.zeros(shape)
    left = np.zeros(shape, dtype=np.int64)
    right = np.zeros(shape, dtype=np.int64)
    size = np.ones(shape)
    t, n = nodes["tree"].to_numpy(), nodes["node"].to_numpy()
    feature[t, n] = nodes["feature"].to_numpy()
    threshold[t, n] = nodes["threshold"].to_numpy()
    left[t, n] = np.maximum(nodes["left"].to_numpy(), 0)
    right[t, n] = np.maximum(nodes["right"].to_numpy(), 0)
    size[t, n] = nodes["size"].to_numpy()
    leaf_adjust = np.vectorize(average_path)(size)
    n_sample = int(nodes["n_sample"].max())
    return {
        "feature": feature,
        "threshold": threshold,
        "left": left,
        "right": right,
        "size": size,
        "leaf_adjust": leaf_adjust,
        "norm": average_path(n_sample),
    }


def market_anomalies(d: DataFrame, contamination: float = 0.01, seed: int = SEED) -> DataFrame:
    """``d`` with ``is_market_anomaly_ml``: rows scoring above the (1 - contamination) quantile.

    The scored rows are written once, since both the quantile and the flags need them.
    """
    path = work_dir(d.sparkSession, "anomaly-scores")
    scores = isolation_scores(d, seed)
    scores.write.parquet(path)
    scores = d.sparkSession.read.schema(scores.schema).parquet(path)
    cut = scores.agg(F.percentile_approx("anomaly_score", 1.0 - contamination, 100000)).first()[0]
    flag = F.col("anomaly_score") > F.lit(cut) if cut is not None else F.lit(False)
    return scores.withColumn("is_market_anomaly_ml", F.coalesce(flag, F.lit(False))).drop("anomaly_score")
