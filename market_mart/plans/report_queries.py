"""Report queries over the star schema: stored summaries and analytic SQL-style reports.

Queries that read a stored table (a summary, the year-partitioned hourly fact)
first build and store it below the session's shared work folder, then read it
back, so the stored layout is what answers them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from market_mart.operators import reports
from market_mart.plans.build import Star, star_from_root
from market_mart.plans.store import VersionedTable, run_concurrently
from market_mart.session import configure, work_dir

SUMMARIES = ("monthly_volatility_summary", "sentiment_return_summary", "asset_performance_summary")


def summary_frames(
    fact: DataFrame, times: DataFrame, assets: DataFrame, bands: DataFrame
) -> dict[str, DataFrame]:
    """The three summaries computed from a daily fact and its dimensions."""
    return {
        "monthly_volatility_summary": reports.monthly_volatility_summary(fact, times, assets),
        "sentiment_return_summary": reports.sentiment_return_summary(fact, bands, assets),
        "asset_performance_summary": reports.asset_performance_summary(fact, assets),
    }


def refresh_summaries(
    spark: SparkSession, warehouse: str, fact: DataFrame, times: DataFrame, assets: DataFrame, bands: DataFrame
) -> dict[str, int]:
    """Recompute the three summaries and publish each as a new version.

    Readers of a summary keep seeing the previous version until the new one is
    complete; the switch is one manifest rename per summary. Returns row counts.
    """

    def refresh_one(name: str, df: DataFrame) -> int:
        table = VersionedTable(spark, f"{warehouse}/{name}")
        table.publish(df, replace_all=True)
        return table.read().count()

    frames = summary_frames(fact, times, assets, bands)
    return run_concurrently({name: (lambda n=name, df=df: refresh_one(n, df)) for name, df in frames.items()})


def refresh_from_star(star: Star, warehouse: str) -> dict[str, int]:
    """Refresh the summaries from a star's own fact and dimensions."""
    return refresh_summaries(
        star.spark, warehouse, star.fact_daily, star.dim_time, star.dim_asset, star.dim_sentiment
    )


def read_summary(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    return VersionedTable(spark, f"{warehouse}/{name}").read()


def _stored_summary(spark: SparkSession, root: str, name: str) -> DataFrame:
    star = star_from_root(spark, root)
    wh = work_dir(spark, "summaries")
    refresh_from_star(star, wh)
    return read_summary(spark, wh, name)


def write_hourly_by_year(hourly: DataFrame, path: str) -> str:
    """Store the hourly fact partitioned by calendar year, sorted by asset and bar time within.

    Range partitioning on (year, asset_key, datetime_utc) splits every year, and a
    hot asset within it, over many tasks while each written file stays sorted.
    """
    (
        hourly.withColumn("year", (F.col("date_key") / 10000).cast("int"))
        .repartitionByRange("year", "asset_key", "datetime_utc")
        .sortWithinPartitions("year", "asset_key", "datetime_utc")
        .write.mode("overwrite")
        .partitionBy("year")
        .parquet(path)
    )
    return path


def _hourly_by_year(spark: SparkSession, root: str) -> DataFrame:
    star = star_from_root(spark, root)
    path = write_hourly_by_year(star.fact_hourly, work_dir(spark, "hourly_by_year"))
    return spark.read.parquet(path)


# ---------------------------------------------------------------- queries


def monthly_volatility_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean volatility, return, RSI and close per asset (stored summary contents)."""
    configure(spark)
    return _stored_summary(spark, root, "monthly_volatility_summary")


def sentiment_return_summary(spark: SparkSession, root: str) -> DataFrame:
    """Return statistics per sentiment band and asset (stored summary contents)."""
    configure(spark)
    return _stored_summary(spark, root, "sentiment_return_summary")


def asset_performance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Close range, mean return and volatility, anomaly and total days per asset (stored)."""
    configure(spark)
    return _stored_summary(spark, root, "asset_performance_summary")


def asset_range_averages(
    spark: SparkSession, root: str, first_key: int = 20240601, last_key: int = 20241231
) -> DataFrame:
    """Unrounded mean close, return and volatility per asset over a date-key range."""
    configure(spark)
    star = star_from_root(spark, root)
    return reports.asset_range_averages(star.fact_daily, star.dim_asset, first_key, last_key)


def hourly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Row count and mean close of the hourly fact."""
    configure(spark)
    return reports.hourly_totals(star_from_root(spark, root).fact_hourly)


def hourly_year_totals(
    spark: SparkSession, root: str, first_key: int = 20250101, last_key: int = 20251231
) -> DataFrame:
    """Count and mean close of hourly bars of one year, reading only that year's partition."""
    configure(spark)
    return reports.hourly_year_totals(_hourly_by_year(spark, root), first_key, last_key)


def hourly_asset_daily(
    spark: SparkSession, root: str, asset_key: int = 1, first_key: int = 20250101, last_key: int = 20250630
) -> DataFrame:
    """Per day, one asset's mean hourly close and total volume, reading only the range's partitions."""
    configure(spark)
    return reports.hourly_asset_daily(_hourly_by_year(spark, root), asset_key, first_key, last_key)


def monthly_volatility_direct(spark: SparkSession, root: str) -> DataFrame:
    """Monthly volatility columns computed directly from the daily fact."""
    configure(spark)
    star = star_from_root(spark, root)
    return reports.monthly_volatility_direct(star.fact_daily, star.dim_time, star.dim_asset)


def monthly_volatility_from_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly volatility columns read from the stored summary."""
    configure(spark)
    return reports.monthly_volatility_from_summary(_stored_summary(spark, root, "monthly_volatility_summary"))


def volume_anomaly_days(spark: SparkSession, root: str) -> DataFrame:
    """Asset-days flagged as volume anomalies."""
    configure(spark)
    star = star_from_root(spark, root)
    return reports.volume_anomaly_days(star.fact_daily, star.dim_asset)


def sentiment_return_report(spark: SparkSession, root: str) -> DataFrame:
    """Return mean, deviation and count per sentiment band and asset, in band order."""
    configure(spark)
    star = star_from_root(spark, root)
    return reports.sentiment_return_report(star.fact_daily, star.dim_sentiment, star.dim_asset)


def leading_symbols(star: Star, n: int) -> list[str]:
    """The ``n`` listed symbols with the smallest list rank (a bounded top-n)."""
    rows = star.landed.asset_catalog.orderBy("list_rank").select("symbol").limit(n).collect()
    return [r[0] for r in rows]


def monthly_volatility_compare(spark: SparkSession, root: str, symbols: list[str] | None = None) -> DataFrame:
    """Stored monthly volatility of chosen assets; by default the two leading listed assets."""
    configure(spark)
    star = star_from_root(spark, root)
    symbols = symbols if symbols is not None else leading_symbols(star, 2)
    wh = work_dir(spark, "summaries")
    refresh_from_star(star, wh)
    return reports.monthly_volatility_compare(read_summary(spark, wh, "monthly_volatility_summary"), symbols)


def anomaly_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Volume-anomaly days per year, month and asset."""
    configure(spark)
    star = star_from_root(spark, root)
    return reports.anomaly_calendar(star.fact_daily, star.dim_time, star.dim_asset)


def rsi_signal_share(spark: SparkSession, root: str) -> DataFrame:
    """Days per asset and RSI signal and their share of the asset's days."""
    configure(spark)
    star = star_from_root(spark, root)
    return reports.rsi_signal_share(star.fact_daily, star.dim_asset, star.dim_trend)


def asset_performance_report(spark: SparkSession, root: str) -> DataFrame:
    """The stored asset summary with anomaly percentage, best mean return first."""
    configure(spark)
    return reports.asset_performance_report(_stored_summary(spark, root, "asset_performance_summary"))
