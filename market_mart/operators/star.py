"""Star schema: the four dimensions, the hourly and daily facts and the wide table.

Keys are derived from natural keys, so a rebuild or a reload never renumbers a
row: ``asset_key`` is the asset's list rank, the daily ``fact_key`` is
asset_key * 10^8 + yyyyMMdd and the hourly one asset_key * 10^10 + epoch seconds.

Joins: the sentiment and trend dimensions have a fixed number of rows (5 and 9)
and are broadcast explicitly. The asset list, the date dimension and the daily
sentiment series grow with the data; they are joined plainly and adaptive
execution turns a join into a broadcast only when the measured side is below
``spark.sql.autoBroadcastJoinThreshold``, keeping a shuffle join beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from market_mart.functions.columns import (
    PRICE_DECIMAL,
    RATIO_DECIMAL,
    RSI_DECIMAL,
    SENTIMENT_BANDS,
    TREND_PAIRS,
    VOLUME_DECIMAL,
    date_key,
    sentiment_band,
    sentiment_band_key,
    to_decimal,
)

DEFAULT_CATEGORY = "Cryptocurrency"

DAILY_FACT_COLUMNS = (
    "fact_key",
    "date_key",
    "asset_key",
    "sentiment_key",
    "trend_key",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "fng_value",
    "daily_return",
    "ma7",
    "ma30",
    "volatility_7d",
    "rsi_14",
    "volume_zscore",
    "is_volume_anomaly",
    "is_market_anomaly_ml",
    "predicted_fng_label_tomorrow",
)

HOURLY_FACT_COLUMNS = (
    "fact_key",
    "date_key",
    "asset_key",
    "datetime_utc",
    "hour",
    "open",
    "high",
    "low",
    "close",
    "adj_close",
    "volume",
)

# Storage type of each daily measure.
DAILY_MEASURE_TYPES = {
    "open": PRICE_DECIMAL,
    "high": PRICE_DECIMAL,
    "low": PRICE_DECIMAL,
    "close": PRICE_DECIMAL,
    "volume": VOLUME_DECIMAL,
    "daily_return": RATIO_DECIMAL,
    "ma7": PRICE_DECIMAL,
    "ma30": PRICE_DECIMAL,
    "volatility_7d": RATIO_DECIMAL,
    "rsi_14": RSI_DECIMAL,
    "volume_zscore": RATIO_DECIMAL,
}


# ---------------------------------------------------------------- sentiment


def sentiment_series(scores: DataFrame) -> DataFrame:
    """One score per date from per-run scores: the row of the greatest run_ts.

    Adds the band recomputed from the score (``fng_classification``) and its key;
    the provider's own label is kept as ``provider_label``.
    """
    pick = F.max(F.struct("run_ts", "fng_value", "fng_classification")).alias("s")
    df = scores.groupBy("date").agg(pick)
    return df.select(
        "date",
        F.col("s.fng_value").cast("int").alias("fng_value"),
        F.col("s.fng_classification").alias("provider_label"),
        sentiment_band("s.fng_value").alias("fng_classification"),
        sentiment_band_key("s.fng_value").cast("int").alias("sentiment_key"),
        F.col("s.run_ts").alias("run_ts"),
    )


# ---------------------------------------------------------------- dimensions


def dim_time(daily_dates: DataFrame, sentiment_dates: DataFrame) -> DataFrame:
    """One row per distinct date seen in daily prices or sentiment; no calendar filling."""
    dates = daily_dates.select("date").union(sentiment_dates.select("date")).distinct()
    dow = ((F.dayofweek("date") + 5) % 7).cast("smallint")
    return dates.select(
        date_key("date").alias("date_key"),
        "date",
        F.year("date").cast("smallint").alias("year"),
        F.quarter("date").cast("smallint").alias("quarter"),
        F.month("date").cast("smallint").alias("month"),
        F.weekofyear("date").cast("smallint").alias("week"),
        dow.alias("day_of_week"),
        F.date_format("date", "EEEE").alias("day_name"),
        (dow >= 5).alias("is_weekend"),
    )


def dim_asset(catalog: DataFrame) -> DataFrame:
    """Asset dimension from the configured list; key = list rank, defaults for missing metadata."""
    return catalog.select(
        F.col("list_rank").cast("bigint").alias("asset_key"),
        "symbol",
        F.coalesce("name", "symbol").alias("name"),
        F.coalesce("category", F.lit(DEFAULT_CATEGORY)).alias("category"),
    )


def dim_sentiment(spark: SparkSession) -> DataFrame:
    """The five fixed score bands."""
    return spark.createDataFrame(
        SENTIMENT_BANDS,
        "sentiment_key int, fng_classification string, fng_label string, fng_min smallint, fng_max smallint",
    )


def dim_trend(spark: SparkSession) -> DataFrame:
    """The nine (trend_label, rsi_signal) pairs keyed 1-9 in alphabetical order."""
    rows = [(i + 1, t, r) for i, (t, r) in enumerate(TREND_PAIRS)]
    return spark.createDataFrame(rows, "trend_key int, trend_label string, rsi_signal string")


# ---------------------------------------------------------------- facts


def fact_market_hourly(current_bars: DataFrame, assets: DataFrame) -> DataFrame:
    """Current bars of listed assets with asset, date and bar keys and decimal values."""
    df = current_bars.join(assets.select("symbol", "asset_key"), "symbol", "inner")
    epoch = F.unix_timestamp("datetime_utc")
    return df.select(
        (F.col("asset_key") * F.lit(10_000_000_000) + epoch).cast("bigint").alias("fact_key"),
        date_key(F.to_date("datetime_utc")).alias("date_key"),
        "asset_key",
        "datetime_utc",
        F.hour("datetime_utc").cast("smallint").alias("hour"),
        *[to_decimal(c, PRICE_DECIMAL).alias(c) for c in ("open", "high", "low", "close", "adj_close")],
        to_decimal("volume", VOLUME_DECIMAL).alias("volume"),
    )


def daily_fact_doubles(
    spark: SparkSession, indicators: DataFrame, assets: DataFrame, sentiment: DataFrame
) -> DataFrame:
    """Daily fact rows with unrounded double measures, keys and labels.

    Listed assets only; the same-day score is attached by a left join, so a day
    without a score keeps NULLs and nothing is carried forward.
    """
    df = indicators.join(assets.select("symbol", "asset_key"), "symbol", "inner")
    df = df.join(sentiment.select("date", "fng_value", "sentiment_key", "fng_classification"), "date", "left")
    df = df.join(F.broadcast(dim_trend(spark)), ["trend_label", "rsi_signal"], "left")
    dk = date_key("date")
    return df.withColumn("date_key", dk).withColumn(
        "fact_key", (F.col("asset_key") * F.lit(100_000_000) + dk).cast("bigint")
    )


def quantize_daily(doubles: DataFrame) -> DataFrame:
    """Store the daily measures at warehouse precision (half away from zero)."""
    cols = [
        "fact_key",
        "date_key",
        "asset_key",
        F.col("sentiment_key").cast("int").alias("sentiment_key"),
        F.col("trend_key").cast("int").alias("trend_key"),
    ]
    for name in DAILY_FACT_COLUMNS[5:]:
        if name in DAILY_MEASURE_TYPES:
            cols.append(to_decimal(name, DAILY_MEASURE_TYPES[name]).alias(name))
        elif name == "fng_value":
            cols.append(F.col("fng_value").cast("smallint").alias("fng_value"))
        elif name == "is_volume_anomaly":
            cols.append(F.col(name))
        elif name == "is_market_anomaly_ml":
            cols.append(
                (F.col(name) if name in doubles.columns else F.lit(None)).cast("boolean").alias(name)
            )
        else:
            cols.append((F.col(name) if name in doubles.columns else F.lit(None)).cast("string").alias(name))
    return doubles.select(*cols)


def daily_fact_without_models(daily: DataFrame) -> DataFrame:
    """The daily fact as first written, before the two model columns exist."""
    return daily.drop("is_market_anomaly_ml", "predicted_fng_label_tomorrow")


# ---------------------------------------------------------------- wide table


def wide_table(
    spark: SparkSession, fact: DataFrame, times: DataFrame, assets: DataFrame
) -> DataFrame:
    """Daily fact denormalized with all four dimensions by left joins, for cube and exploration."""
    sent = dim_sentiment(spark).select("sentiment_key", "fng_label", "fng_classification")
    trend = dim_trend(spark)
    df = (
        fact.join(times.select("date_key", "date", "year", "quarter", "month"), "date_key", "left")
        .join(assets.select("asset_key", "symbol", "name"), "asset_key", "left")
        .join(F.broadcast(sent), "sentiment_key", "left")
        .join(F.broadcast(trend), "trend_key", "left")
    )
    flag = F.col("is_market_anomaly_ml")
    return df.select(
        "fact_key",
        "symbol",
        "name",
        "date",
        F.col("year").cast("int").alias("year"),
        F.col("quarter").cast("int").alias("quarter"),
        F.col("month").cast("int").alias("month"),
        F.col("year").cast("string").alias("year_text"),
        F.concat(F.lit("Q"), F.col("quarter").cast("string")).alias("quarter_text"),
        "fng_label",
        "fng_classification",
        "trend_label",
        "rsi_signal",
        *[F.col(c).cast("double").alias(c) for c in ("close", "volume", "daily_return", "volatility_7d", "rsi_14", "fng_value")],
        flag.alias("is_market_anomaly_ml"),
        F.when(flag, "True").when(~flag, "False").alias("anomaly_text"),
        "predicted_fng_label_tomorrow",
    )
