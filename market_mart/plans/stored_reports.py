"""Reports answered from the stored tables of a warehouse, which is loaded once for all of them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from market_mart.operators import reports
from market_mart.plans.jobs import rebuild
from market_mart.plans.store import run_concurrently
from market_mart.plans.warehouse import Warehouse, year_of_key
from market_mart.session import configure, work_dir


class StoredTables:
    """The tables of one committed warehouse state; later loads don't change what it reads."""

    def __init__(self, wh: Warehouse):
        self.tables = wh.begin()

    def __getattr__(self, name: str) -> DataFrame:
        return self.tables[name].read()

    def hourly_years(self, first_key: int, last_key: int) -> DataFrame:
        """The hourly fact of the years that a range of date keys touches; other years' folders aren't read."""
        years = range(first_key // 10_000, last_key // 10_000 + 1)
        return self.tables["fact_market_hourly"].read_partitions(years).withColumn("year", year_of_key())

    def leading_symbols(self, n: int) -> list[str]:
        return [r.symbol for r in self.dim_asset.orderBy("asset_key").select("symbol").limit(n).collect()]


def hourly_year_totals(t: StoredTables, first_key: int = 20250101, last_key: int = 20251231) -> DataFrame:
    return reports.hourly_year_totals(t.hourly_years(first_key, last_key), first_key, last_key)


def hourly_asset_daily(t: StoredTables, asset_key: int = 1, first_key: int = 20250101, last_key: int = 20250630) -> DataFrame:
    return reports.hourly_asset_daily(t.hourly_years(first_key, last_key), asset_key, first_key, last_key)


def monthly_volatility_compare(t: StoredTables, symbols: list[str] | None = None) -> DataFrame:
    return reports.monthly_volatility_compare(t.monthly_volatility_summary, symbols or t.leading_symbols(2))


# Every report by name, as a function of the stored tables.
REPORTS: dict[str, Callable[[StoredTables], DataFrame]] = {
    "asset_range_averages": lambda t: reports.asset_range_averages(t.fact_market_daily, t.dim_asset),
    "hourly_totals": lambda t: reports.hourly_totals(t.fact_market_hourly),
    "hourly_year_totals": hourly_year_totals,
    "hourly_asset_daily": hourly_asset_daily,
    "monthly_volatility_direct": lambda t: reports.monthly_volatility_direct(t.fact_market_daily, t.dim_time, t.dim_asset),
    "monthly_volatility_from_summary": lambda t: reports.monthly_volatility_from_summary(t.monthly_volatility_summary),
    "volume_anomaly_days": lambda t: reports.volume_anomaly_days(t.fact_market_daily, t.dim_asset),
    "sentiment_return_report": lambda t: reports.sentiment_return_report(t.fact_market_daily, t.dim_sentiment, t.dim_asset),
    "monthly_volatility_compare": monthly_volatility_compare,
    "anomaly_calendar": lambda t: reports.anomaly_calendar(t.fact_market_daily, t.dim_time, t.dim_asset),
    "rsi_signal_share": lambda t: reports.rsi_signal_share(t.fact_market_daily, t.dim_asset, t.dim_trend),
    "asset_performance_report": lambda t: reports.asset_performance_report(t.asset_performance_summary),
}


def stored_report(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """One report over the warehouse as last committed."""
    configure(spark)
    return REPORTS[name](StoredTables(Warehouse(spark, warehouse)))


def publish_stored_reports(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load the warehouse from all landed runs, then write every report's rows from its stored tables.

    Each report becomes a table below ``reports`` in the warehouse folder. Returns the row
    count per report. All reports read the same committed state.
    """
    configure(spark)
    wh = Warehouse(spark, warehouse or work_dir(spark, "warehouse"))
    rebuild(wh, root, wh.model())
    stored = StoredTables(wh)

    def write(name: str) -> int:
        path = f"{wh.root}/reports/{name}"
        REPORTS[name](stored).write.mode("overwrite").parquet(path)
        return spark.read.parquet(path).count()

    counts = run_concurrently({name: (lambda n=name: write(n)) for name in REPORTS})
    return spark.createDataFrame(list(counts.items()), "report string, row_count bigint")
