"""Model jobs: next-day sentiment training and scoring, and the market anomaly forest.

Training reads the daily fact, fits on a seeded key-hash split and saves an MLlib
``PipelineModel`` below a model folder; scoring loads it and labels every daily
row. The anomaly forest is refitted on every run over all assets together.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from market_mart.operators import models
from market_mart.plans.build import Star, star_from_root
from market_mart.plans.history import staged
from market_mart.plans.store import VersionedTable
from market_mart.session import configure, work_dir

log = logging.getLogger(__name__)


def model_frame(star: Star) -> DataFrame:
    """Daily fact rows with unrounded features, keys and the day's band code."""
    return star.daily_doubles


def train_for(star: Star, model_path: str) -> DataFrame:
    """Train and save the next-day model from a star; one summary row, none without a fact."""
    d = model_frame(star)
    if d.limit(1).count() == 0:
        log.error("no daily fact rows: the next-day sentiment model is not trained")
        return star.spark.createDataFrame([], "n_train bigint, n_test bigint, n_classes int, accuracy double")
    split = models.train_test_split(models.training_set(d))
    return models.train_sentiment_model(split, model_path)


def fact_with_models(star: Star, model_path: str | None) -> DataFrame:
    """The stored-precision daily fact with both model columns filled.

    Both model columns are attached to the daily rows themselves (scoring passes
    every column through), so the fact is never joined back to its own keys.
    """
    from market_mart.operators.star import quantize_daily

    d = model_frame(star).drop("is_market_anomaly_ml", "predicted_fng_label_tomorrow")
    return quantize_daily(models.predict_next_day(models.market_anomalies(d), model_path))


def train_from_snapshots(spark: SparkSession, snapshots: str, model_path: str) -> DataFrame:
    """Train the next-day model from the newest daily fact and sentiment dimension snapshots.

    Returns no row (and saves nothing) when no daily fact snapshot exists.
    """
    from market_mart.plans import store

    try:
        fact = store.latest_snapshot(spark, f"{snapshots}/fact_market_daily").drop("run_ts")
    except FileNotFoundError:
        log.error("no daily fact snapshot below %s: the model is not trained", snapshots)
        return spark.createDataFrame([], "n_train bigint, n_test bigint, n_classes int, accuracy double")
    bands = store.latest_snapshot(spark, f"{snapshots}/dim_sentiment").select("sentiment_key", "fng_classification")
    d = fact.join(F.broadcast(bands), "sentiment_key", "left")
    return models.train_sentiment_model(models.train_test_split(models.training_set(d)), model_path)


# ---------------------------------------------------------------- queries


def next_day_label(spark: SparkSession, root: str) -> DataFrame:
    """Each asset-day with the band of the asset's next existing day."""
    configure(spark)
    return models.next_day_label(model_frame(star_from_root(spark, root)))


def sentiment_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Training rows for next-day sentiment: market features, today's score, tomorrow's band."""
    configure(spark)
    rows = models.training_set(model_frame(star_from_root(spark, root)))
    if rows.limit(100).count() < 100:
        log.warning("fewer than 100 training rows for the next-day sentiment model")
    return rows


def sentiment_train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded, unstratified 80/20 split of the training rows by key hash."""
    configure(spark)
    split = models.train_test_split(models.training_set(model_frame(star_from_root(spark, root))))
    return split.select("asset_key", "date_key", "is_test")


def train_sentiment_model(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Fit and save the five-class next-day random forest; report sizes and hold-out accuracy."""
    configure(spark)
    model_path = model_path or work_dir(spark, "models") + "/next_day_sentiment"
    return train_for(star_from_root(spark, root), model_path)


def sentiment_model_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out accuracy of the next-day classifier next to the majority-class baseline."""
    configure(spark)
    star = star_from_root(spark, root)
    model_path = work_dir(spark, "models") + "/next_day_sentiment"
    trained = train_for(star, model_path)
    split = models.train_test_split(models.training_set(model_frame(star)))
    train_counts = split.where(~F.col("is_test")).groupBy("target_fng_tomorrow").count()
    majority = train_counts.orderBy(F.desc("count"), "target_fng_tomorrow").limit(1).select(
        F.col("target_fng_tomorrow").alias("majority_label")
    )
    test = split.where(F.col("is_test"))
    baseline = test.join(majority, how="inner", on=F.col("target_fng_tomorrow") == F.col("majority_label"))
    n_test = test.count()
    base = baseline.count() / n_test if n_test else None
    return trained.select("n_train", "n_test", "accuracy").withColumn("majority_accuracy", F.lit(base).cast("double"))


def backtest_sentiment_model(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the next-day model in each quarter, fitted on the time before it, next to repeating today's band."""
    configure(spark)
    rows = models.training_set(model_frame(star_from_root(spark, root)), also=("target_date_key", "fng_classification"))
    return models.backtest(staged(rows, "backtest-rows"))


def predict_next_day_sentiment(
    spark: SparkSession, root: str, model_path: str | None = None, warehouse: str | None = None
) -> DataFrame:
    """Label every daily fact row with the saved model's next-day band and store the column."""
    configure(spark)
    star = star_from_root(spark, root)
    if model_path is None:
        model_path = work_dir(spark, "models") + "/next_day_sentiment"
        train_for(star, model_path)
    from market_mart.operators.star import quantize_daily

    fact = quantize_daily(models.predict_next_day(model_frame(star), model_path))
    warehouse = warehouse or work_dir(spark, "warehouse")
    table = VersionedTable(spark, f"{warehouse}/fact_market_daily")
    table.publish(fact, replace_all=True)
    return table.read().select("asset_key", "date_key", "predicted_fng_label_tomorrow")


def market_anomaly_forest(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Flag the most isolated 1% of asset-days and store the flag in the daily fact."""
    configure(spark)
    star = star_from_root(spark, root)
    from market_mart.operators.star import quantize_daily

    fact = quantize_daily(models.market_anomalies(model_frame(star)))
    warehouse = warehouse or work_dir(spark, "warehouse")
    table = VersionedTable(spark, f"{warehouse}/fact_market_daily")
    table.publish(fact, replace_all=True)
    return table.read().select("asset_key", "date_key", "is_market_anomaly_ml")
