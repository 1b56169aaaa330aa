"""Warehouse build queries: staging, daily series, indicators, dimensions and facts.

Each function takes a session and the folder holding the landed tables and
returns a lazily planned DataFrame; none collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from market_mart.operators import indicators as ind
from market_mart.plans.build import Star, star_from_root
from market_mart.plans.store import snapshot_star
from market_mart.session import configure, work_dir


def staged_bars(spark: SparkSession, root: str) -> DataFrame:
    """Landed bars of every run, cleaned and deduplicated per (run_ts, symbol, hour)."""
    configure(spark)
    return star_from_root(spark, root, staged=False).staged_bars


def current_hourly_bars(spark: SparkSession, root: str) -> DataFrame:
    """The latest landed version of every (symbol, hour) across runs."""
    configure(spark)
    return star_from_root(spark, root, staged=False).current_bars


def sentiment_series(spark: SparkSession, root: str) -> DataFrame:
    """One sentiment score per date from the newest run, with its band and the provider label."""
    configure(spark)
    return star_from_root(spark, root, staged=False).sentiment.select(
        "date", "fng_value", "provider_label", "fng_classification", "sentiment_key", "run_ts"
    )


def daily_ohlcv(spark: SparkSession, root: str) -> DataFrame:
    """Daily open/high/low/close/volume per symbol and UTC date."""
    configure(spark)
    return star_from_root(spark, root, staged=False).daily.select(*ind.DAILY_COLUMNS)


def daily_returns_and_averages(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars with return, 7- and 30-row moving averages and 7-row volatility."""
    configure(spark)
    daily = star_from_root(spark, root, staged=False).daily.select(*ind.DAILY_COLUMNS)
    return ind.add_returns_and_averages(daily)


def rsi_14(spark: SparkSession, root: str) -> DataFrame:
    """14-period RSI of daily closes per symbol with its signal."""
    configure(spark)
    daily = star_from_root(spark, root, staged=False).daily.select(*ind.DAILY_COLUMNS)
    return ind.add_rsi(daily).select("symbol", "date", "rsi_14", "rsi_signal")


def volume_zscore(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 30-row volume z-score per symbol and the volume anomaly flag."""
    configure(spark)
    daily = star_from_root(spark, root, staged=False).daily.select(*ind.DAILY_COLUMNS)
    return ind.add_volume_zscore(daily).select("symbol", "date", "volume_zscore", "is_volume_anomaly")


def daily_indicators(spark: SparkSession, root: str) -> DataFrame:
    """All daily indicators with trend and RSI labels."""
    configure(spark)
    return star_from_root(spark, root, staged=False).indicators


def dim_time_build(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension over every date seen in daily prices or sentiment."""
    configure(spark)
    return star_from_root(spark, root, staged=False).dim_time


def dim_asset_build(spark: SparkSession, root: str) -> DataFrame:
    """Asset dimension from the configured asset list."""
    configure(spark)
    return star_from_root(spark, root, staged=False).dim_asset


def fact_market_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly fact: current bars of listed assets with keys and decimal values."""
    configure(spark)
    return star_from_root(spark, root, staged=False).fact_hourly


def newest_run(star: Star) -> str:
    """The greatest run_ts among landed bars, price and sentiment responses (a small aggregate)."""
    runs = (
        star.landed.hourly_bars.select("run_ts")
        .union(star.landed.price_payloads.select("run_ts"))
        .union(star.landed.sentiment_payloads.select("run_ts"))
    )
    return runs.agg(F.max("run_ts")).first()[0]


def build_star_schema(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build all six star tables from all landed history, snapshot them under the newest
    run_ts and return the stored daily fact."""
    configure(spark)
    star = star_from_root(spark, root, with_hourly=True)
    out = out or work_dir(spark, "star")
    paths = snapshot_star(star, out, newest_run(star))
    return spark.read.parquet(paths["fact_market_daily"])


def cube_wide_table(spark: SparkSession, root: str) -> DataFrame:
    """The daily fact denormalized with its four dimensions."""
    from market_mart.operators.star import wide_table

    configure(spark)
    star = star_from_root(spark, root)
    return wide_table(spark, star.fact_daily, star.dim_time, star.dim_asset)
