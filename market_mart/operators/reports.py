"""Star-schema reports: the three stored summaries and the analytic queries.

Reports read the daily fact with its stored decimal values and join only the
dimensions they need, by inner joins, so facts with a NULL or unmatched key drop
out. Means are rounded half away from zero from the exact decimal sum and count.
Dimensions are small (dates, assets, five bands, nine trend pairs) and adaptive
execution broadcasts them by measured size; the fact side is never shuffled for
a dimension join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from market_mart.functions.columns import pct


def mean_rounded(c: str, scale: int) -> Column:
    """Mean of a decimal column from its exact sum and count, rounded half away from zero."""
    col = F.col(c).cast("decimal(38,12)")
    return F.round(F.try_divide(F.sum(col), F.count(col).cast("decimal(20,0)")), scale).cast("double")


def _with_time(fact: DataFrame, times: DataFrame) -> DataFrame:
    return fact.join(times.select("date_key", "year", "month"), "date_key", "inner")


def _with_asset(fact: DataFrame, assets: DataFrame) -> DataFrame:
    return fact.join(assets.select("asset_key", "symbol", "name"), "asset_key", "inner")


def _with_band(fact: DataFrame, bands: DataFrame) -> DataFrame:
    return fact.join(F.broadcast(bands.select("sentiment_key", "fng_label", "fng_min", "fng_max")), "sentiment_key", "inner")


def monthly_volatility_summary(fact: DataFrame, times: DataFrame, assets: DataFrame) -> DataFrame:
    """Per year, month and asset over days with a volatility value."""
    df = _with_asset(_with_time(fact.where(F.col("volatility_7d").isNotNull()), times), assets)
    return df.groupBy("year", "month", "symbol", "name").agg(
        mean_rounded("volatility_7d", 6).alias("avg_volatility_7d"),
        mean_rounded("daily_return", 6).alias("avg_daily_return"),
        mean_rounded("rsi_14", 4).alias("avg_rsi_14"),
        mean_rounded("close", 4).alias("avg_close"),
        F.count(F.lit(1)).alias("trading_days"),
    ).select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        "symbol",
        "name",
        "avg_volatility_7d",
        "avg_daily_return",
        "avg_rsi_14",
        "avg_close",
        "trading_days",
    )


def sentiment_return_summary(fact: DataFrame, bands: DataFrame, assets: DataFrame) -> DataFrame:
    """Per sentiment band and asset over days with a return and a score."""
    df = _with_asset(_with_band(fact.where(F.col("daily_return").isNotNull()), bands), assets)
    return df.groupBy("fng_label", "fng_min", "fng_max", "symbol").agg(
        mean_rounded("daily_return", 6).alias("avg_return"),
        F.round(F.stddev_samp(F.col("daily_return").cast("double")), 6).alias("stddev_return"),
        mean_rounded("volatility_7d", 6).alias("avg_volatility"),
        F.count(F.lit(1)).alias("observation_count"),
    )


def asset_performance_summary(fact: DataFrame, assets: DataFrame) -> DataFrame:
    """Per asset over all its days."""
    df = _with_asset(fact, assets)
    return df.groupBy("symbol", "name").agg(
        F.round(F.min("close"), 4).cast("double").alias("min_close"),
        F.round(F.max("close"), 4).cast("double").alias("max_close"),
        mean_rounded("close", 4).alias("avg_close"),
        mean_rounded("daily_return", 6).alias("avg_daily_return"),
        mean_rounded("volatility_7d", 6).alias("avg_volatility"),
        F.count_if(F.col("is_volume_anomaly")).alias("anomaly_days"),
        F.count(F.lit(1)).alias("total_trading_days"),
    )


def asset_range_averages(
    fact: DataFrame, assets: DataFrame, first_key: int = 20240601, last_key: int = 20241231
) -> DataFrame:
    """Unrounded mean close, return and volatility per asset over a date-key range."""
    df = _with_asset(fact.where(F.col("date_key").between(first_key, last_key)), assets)
    return df.groupBy("symbol").agg(
        F.avg(F.col("close").cast("double")).alias("avg_close"),
        F.avg(F.col("daily_return").cast("double")).alias("avg_return"),
        F.avg(F.col("volatility_7d").cast("double")).alias("avg_volatility"),
    )


def monthly_volatility_direct(fact: DataFrame, times: DataFrame, assets: DataFrame) -> DataFrame:
    """The monthly volatility columns computed straight from the daily fact."""
    return monthly_volatility_summary(fact, times, assets).select(
        "year", "month", "symbol", "avg_volatility_7d", "avg_daily_return", "trading_days"
    )


def monthly_volatility_from_summary(summary: DataFrame) -> DataFrame:
    """The same columns read from the stored monthly summary."""
    return summary.select("year", "month", "symbol", "avg_volatility_7d", "avg_daily_return", "trading_days")


def volume_anomaly_days(fact: DataFrame, assets: DataFrame) -> DataFrame:
    """Asset-days flagged as volume anomalies with their stored z-score."""
    df = _with_asset(fact.where(F.col("is_volume_anomaly")), assets)
    return df.select("date_key", "symbol", F.col("volume_zscore").cast("double").alias("volume_zscore"))


def sentiment_return_report(fact: DataFrame, bands: DataFrame, assets: DataFrame) -> DataFrame:
    """Return mean, deviation and count per band and asset, in band order."""
    df = _with_asset(_with_band(fact.where(F.col("daily_return").isNotNull()), bands), assets)
    agg = df.groupBy("fng_label", "fng_min", "symbol").agg(
        mean_rounded("daily_return", 6).alias("avg_return"),
        F.round(F.stddev_samp(F.col("daily_return").cast("double")), 6).alias("return_std"),
        F.count(F.lit(1)).alias("n"),
    )
    return agg.orderBy("fng_min", "symbol").select("fng_label", "symbol", "avg_return", "return_std", "n")


def monthly_volatility_compare(summary: DataFrame, symbols: list[str]) -> DataFrame:
    """Stored monthly volatility of the chosen symbols."""
    return monthly_volatility_from_summary(summary.where(F.col("symbol").isin(symbols)))


def anomaly_calendar(fact: DataFrame, times: DataFrame, assets: DataFrame) -> DataFrame:
    """Volume-anomaly days per year, month and asset; months without any are absent."""
    df = _with_asset(_with_time(fact.where(F.col("is_volume_anomaly")), times), assets)
    return df.groupBy(
        F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"), "symbol"
    ).agg(F.count(F.lit(1)).alias("anomaly_count"))


def rsi_signal_share(fact: DataFrame, assets: DataFrame, trends: DataFrame) -> DataFrame:
    """Days per asset and RSI signal and their share of the asset's days."""
    df = _with_asset(fact, assets).join(F.broadcast(trends.select("trend_key", "rsi_signal")), "trend_key", "inner")
    counts = df.groupBy("symbol", "rsi_signal").agg(F.count(F.lit(1)).alias("days"))
    total = F.sum("days").over(Window.partitionBy("symbol"))
    return counts.select("symbol", "rsi_signal", "days", pct(F.col("days"), total).alias("pct"))


def asset_performance_report(summary: DataFrame) -> DataFrame:
    """The asset summary with the anomaly percentage, best mean return first (NULL first)."""
    return summary.select(
        "symbol",
        "name",
        "min_close",
        "max_close",
        "avg_close",
        "avg_daily_return",
        "avg_volatility",
        "anomaly_days",
        "total_trading_days",
        pct("anomaly_days", "total_trading_days").alias("anomaly_pct"),
    ).orderBy(F.col("avg_daily_return").desc_nulls_first())


def hourly_totals(hourly: DataFrame) -> DataFrame:
    """Row count and mean close of the hourly fact."""
    return hourly.agg(
        F.count(F.lit(1)).alias("row_count"), F.avg(F.col("close").cast("double")).alias("avg_close")
    )


def year_bounds(first_key: int, last_key: int) -> tuple[int, int]:
    """Calendar years spanned by a yyyyMMdd key range."""
    return first_key // 10000, last_key // 10000


def hourly_year_totals(hourly_by_year: DataFrame, first_key: int = 20250101, last_key: int = 20251231) -> DataFrame:
    """Count and mean close of hourly bars in a date-key range.

    The table is stored partitioned by ``year``; the year predicate derived from the
    range prunes partitions, the date_key predicate keeps the exact rows.
    """
    lo, hi = year_bounds(first_key, last_key)
    df = hourly_by_year.where(F.col("year").between(lo, hi) & F.col("date_key").between(first_key, last_key))
    return hourly_totals(df)


def hourly_asset_daily(
    hourly_by_year: DataFrame, asset_key: int = 1, first_key: int = 20250101, last_key: int = 20250630
) -> DataFrame:
    """Per day: one asset's mean hourly close and total volume over a date-key range."""
    lo, hi = year_bounds(first_key, last_key)
    df = hourly_by_year.where(
        F.col("year").between(lo, hi)
        & (F.col("asset_key") == asset_key)
        & F.col("date_key").between(first_key, last_key)
    )
    return df.groupBy("date_key").agg(
        F.avg(F.col("close").cast("double")).alias("avg_hourly_close"),
        F.sum(F.col("volume").cast("double")).alias("total_volume"),
    )
