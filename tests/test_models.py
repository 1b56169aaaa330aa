"""Model operators: planted anomalies, split stability and the next-day classifier.

The rows are made up for the tests.
"""

from __future__ import annotations

import random
import tempfile

from pyspark.sql import functions as F

from market_mart.operators import models


def market_rows(spark, n=1000, extremes=5, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        rows.append((i % 10 + 1, 20200101 + i, rnd.gauss(0, 0.02), abs(rnd.gauss(0.03, 0.01)), rnd.uniform(30, 70), rnd.gauss(0, 1), 50.0))
    for j in range(extremes):
        rows.append((99, 20300101 + j, 5.0 + j, 3.0, 99.0, 25.0, 50.0))
    return spark.createDataFrame(
        rows, "asset_key bigint, date_key int, daily_return double, volatility_7d double, rsi_14 double, volume_zscore double, fng_value double"
    )


def test_isolation_forest_flags_planted_outliers(spark):
    flags = models.market_anomalies(market_rows(spark))
    rows = flags.collect()
    flagged = {(r.asset_key, r.date_key) for r in rows if r.is_market_anomaly_ml}
    assert {(99, 20300101 + j) for j in range(5)} <= flagged
    assert 0.005 * len(rows) <= len(flagged) <= 0.015 * len(rows)
    assert all(r.is_market_anomaly_ml is not None for r in rows)


def test_isolation_forest_is_deterministic(spark):
    a = models.isolation_scores(market_rows(spark)).orderBy("asset_key", "date_key").collect()
    b = models.isolation_scores(market_rows(spark).repartition(7)).orderBy("asset_key", "date_key").collect()
    assert [r.anomaly_score for r in a] == [r.anomaly_score for r in b]


def test_split_share_and_stability(spark):
    rows = market_rows(spark, extremes=0).withColumn("target_fng_tomorrow", F.lit("fear"))
    a = models.train_test_split(rows)
    b = models.train_test_split(rows.repartition(5))
    sa = {(r.asset_key, r.date_key): r.is_test for r in a.collect()}
    sb = {(r.asset_key, r.date_key): r.is_test for r in b.collect()}
    assert sa == sb
    n, k = len(sa), sum(sa.values())
    assert abs(k - 0.2 * n) <= 3 * (0.16 * n) ** 0.5
    five = spark.createDataFrame([(1, 20250101 + i) for i in range(5)], "asset_key bigint, date_key int")
    assert models.train_test_split(five).where("is_test").count() >= 1


def test_classifier_learns_a_learnable_target(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(600):
        score = rnd.uniform(0, 100)
        label = "fear" if score < 50 else "greed"
        rows.append((i % 5 + 1, 20200101 + i, rnd.gauss(0, 0.02), 0.03, 50.0, 0.0, score, label))
    df = spark.createDataFrame(
        rows,
        "asset_key bigint, date_key int, daily_return double, volatility_7d double, rsi_14 double, volume_zscore double, fng_value double, target_fng_tomorrow string",
    )
    path = tempfile.mkdtemp(prefix="model-") + "/m"
    report = models.train_sentiment_model(models.train_test_split(df), path).collect()[0]
    assert report.n_classes == 2 and report.accuracy > 0.8
    with_gap = df.withColumn("daily_return", F.when(F.col("date_key") % 7 == 0, None).otherwise(F.col("daily_return")))
    preds = models.predict_next_day(with_gap, path).collect()
    assert {p.predicted_fng_label_tomorrow for p in preds} <= {"fear", "greed"}
    original = {(r.asset_key, r.date_key): r.daily_return for r in with_gap.collect()}
    assert {(p.asset_key, p.date_key): p.daily_return for p in preds} == original
    unknown = models.predict_next_day(df, None).collect()
    assert {p.predicted_fng_label_tomorrow for p in unknown} == {"unknown"}


def test_next_day_label_uses_next_existing_row(spark):
    d = spark.createDataFrame([(1, 20250101, "fear"), (1, 20250105, "greed"), (2, 20250101, None)], "asset_key bigint, date_key int, fng_classification string")
    got = {(r.asset_key, r.date_key): r.target_fng_tomorrow for r in models.next_day_label(d).collect()}
    assert got == {(1, 20250101): "greed", (1, 20250105): None, (2, 20250101): None}


def test_more_rows_leave_the_split_of_the_others_as_it_is(spark):
    """Made-up keys: a row's side must not depend on the other rows."""
    few = spark.range(1000).selectExpr("cast(id as int) as asset_key", "20240101 as date_key")
    more = spark.range(2000).selectExpr("cast(id as int) as asset_key", "20240101 as date_key")
    sides = lambda df: {r.asset_key for r in models.train_test_split(df).where("is_test and asset_key < 1000").collect()}
    assert sides(few) == sides(more) and 150 < len(sides(few)) < 250


def test_backtest_fits_each_quarter_on_the_time_before_it(spark):
    """Tomorrow's band follows from the score, except that it turns around in the last quarter."""
    days = [int(f"2024{m:02d}{d:02d}") for m in range(1, 10) for d in range(1, 28)]
    rows = []
    for asset in range(1, 5):
        for i, day in enumerate(days[:-1]):
            score = float((i * 37 + asset * 11) % 100)
            band = "fear" if (score < 50) == (day < 20240701) else "greed"
            rows.append((asset, day, 0.01, 0.03, None, 0.0, score, band, days[i + 1], "fear" if i % 2 else None))
    columns = "daily_return double, volatility_7d double, rsi_14 double, volume_zscore double, fng_value double, target_fng_tomorrow string"
    df = spark.createDataFrame(rows, f"asset_key bigint, date_key int, {columns}, target_date_key int, fng_classification string")
    second, third = models.backtest(df).orderBy("quarter").collect()
    # The last day of a quarter has its target in the next one, so it doesn't train that one.
    assert (second.year, second.quarter, second.n_train, second.n_test) == (2024, 2, 4 * 80, 4 * 81)
    assert (third.quarter, third.n_train, third.n_test) == (3, 4 * 161, 4 * 80)
    assert second.accuracy > 0.9 and third.accuracy < 0.1
    repeated = [r[9] == r[7] for r in rows if 20240400 < r[1] < 20240700]
    assert abs(second.persistence_accuracy - sum(repeated) / len(repeated)) < 1e-9
    assert models.backtest(df.limit(0)).count() == 0
