"""Assembly of the warehouse plan from landed tables.

``Landed`` holds the five landed inputs, optionally cut to the runs up to a given
run_ts. ``Star`` builds every derived frame lazily, once per instance, so that a
job which needs several of them shares one logical plan; nothing runs until a
caller writes or collects.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from market_mart.operators import bars, indicators, star
from market_mart.sources import price_payloads as pp
from market_mart.sources import sentiment_payloads as sp
from market_mart.session import work_dir
from market_mart.sources import tables


@dataclass
class Landed:
    """The landed inputs of the warehouse."""

    hourly_bars: DataFrame
    price_payloads: DataFrame
    sentiment_payloads: DataFrame
    asset_catalog: DataFrame
    run_audit: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str, upto_run: str | None = None) -> "Landed":
        """Read the landed tables below ``root``; with ``upto_run``, only runs at or before it."""
        frames = {name: tables.read_table(spark, root, name) for name in tables.LANDED_TABLES}
        if upto_run is not None:
            for name in (tables.HOURLY_BARS, tables.PRICE_PAYLOADS, tables.SENTIMENT_PAYLOADS):
                frames[name] = frames[name].where(F.col("run_ts") <= F.lit(upto_run))
        return cls(**frames)

    def bar_runs(self) -> list[str]:
        """Runs with landed bars or price responses (one per day, a small aggregate)."""
        runs = self.hourly_bars.select("run_ts").union(self.price_payloads.select("run_ts")).distinct()
        return [r.run_ts for r in runs.collect()]

    def with_assets(self, assets: DataFrame) -> "Landed":
        """The same inputs with the rows of an asset dimension added that the configured list lacks."""
        columns = ["symbol", "name", "category", "list_rank"]
        more = assets.withColumnRenamed("asset_key", "list_rank").join(self.asset_catalog, "symbol", "left_anti")
        return replace(self, asset_catalog=self.asset_catalog.select(columns).unionByName(more.select(columns)))

    def only_runs(self, runs: list[str]) -> "Landed":
        """The same inputs restricted to some runs."""
        keep = F.col("run_ts").isin(runs)
        return Landed(
            self.hourly_bars.where(keep),
            self.price_payloads.where(keep),
            self.sentiment_payloads.where(keep),
            self.asset_catalog,
            self.run_audit,
        )


class Star:
    """Every derived frame of the warehouse, built lazily from ``Landed`` inputs."""

    def __init__(
        self,
        spark: SparkSession,
        landed: Landed,
        forward_fill: bool = True,
        stage_dir: str | None = None,
        with_hourly: bool = False,
    ):
        self.spark = spark
        self.landed = landed
        self.forward_fill = forward_fill
        self.stage_dir = stage_dir
        # A build that also needs the hourly fact stages the current hourly bars once
        # and rolls the daily bars up from them, so the landed rows are shuffled once.
        self.with_hourly = with_hourly and stage_dir is not None

    def _stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write a frame that several outputs reuse once and read it back.

        The written copy cuts the lineage, so the hourly shuffle and the payload
        parsing run once per build and a lost executor recomputes nothing upstream.
        """
        if self.stage_dir is None:
            return df
        path = f"{self.stage_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    # staging -------------------------------------------------------------
    @cached_property
    def landed_bars(self) -> DataFrame:
        return bars.landed_bars(self.landed.hourly_bars, self.landed.price_payloads)

    @cached_property
    def staged_bars(self) -> DataFrame:
        return bars.staged_bars(self.landed_bars)

    @cached_property
    def current_bars(self) -> DataFrame:
        current = bars.current_hourly_bars(self.landed_bars)
        return self._stage(current, "current_bars") if self.with_hourly else current

    @cached_property
    def ingested_bars(self) -> DataFrame:
        return pp.ingest_bars(self.landed.price_payloads)

    @cached_property
    def scores(self) -> DataFrame:
        return sp.ingest_scores(self.landed.sentiment_payloads)

    @cached_property
    def sentiment(self) -> DataFrame:
        return self._stage(star.sentiment_series(self.scores), "sentiment_series")

    # daily series --------------------------------------------------------
    @cached_property
    def daily(self) -> DataFrame:
        if self.with_hourly:
            daily = bars.roll_up_daily(self.current_bars)
        else:
            daily = bars.daily_ohlcv(self.landed_bars)
        return self._stage(daily, "daily_ohlcv")

    @cached_property
    def indicators(self) -> DataFrame:
        return indicators.daily_indicators(self.daily, self.forward_fill)

    # dimensions ----------------------------------------------------------
    @cached_property
    def dim_time(self) -> DataFrame:
        return star.dim_time(self.daily, self.sentiment)

    @cached_property
    def dim_asset(self) -> DataFrame:
        return star.dim_asset(self.landed.asset_catalog)

    @cached_property
    def dim_sentiment(self) -> DataFrame:
        return star.dim_sentiment(self.spark)

    @cached_property
    def dim_trend(self) -> DataFrame:
        return star.dim_trend(self.spark)

    # facts ---------------------------------------------------------------
    @cached_property
    def fact_hourly(self) -> DataFrame:
        return star.fact_market_hourly(self.current_bars, self.dim_asset)

    @cached_property
    def daily_doubles(self) -> DataFrame:
        """Daily fact rows with unrounded doubles, symbol, date and labels."""
        doubles = star.daily_fact_doubles(self.spark, self.indicators, self.dim_asset, self.sentiment)
        return self._stage(doubles, "daily_fact_doubles")

    @cached_property
    def fact_daily(self) -> DataFrame:
        return star.quantize_daily(self.daily_doubles)

    def tables(self) -> dict[str, DataFrame]:
        """The six star tables by name."""
        return {
            "dim_time": self.dim_time,
            "dim_asset": self.dim_asset,
            "dim_sentiment": self.dim_sentiment,
            "dim_trend": self.dim_trend,
            "fact_market_hourly": self.fact_hourly,
            "fact_market_daily": self.fact_daily,
        }


def star_from_root(
    spark: SparkSession, root: str, upto_run: str | None = None, staged: bool = True, with_hourly: bool = False
) -> Star:
    """A ``Star`` over the landed tables below ``root``.

    With ``staged`` the daily bars and the sentiment series are written once below
    the shared work folder and reused by every output built from this star; with
    ``with_hourly`` the current hourly bars are staged too and feed both facts.
    """
    stage_dir = work_dir(spark, "stage") if staged else None
    return Star(spark, Landed.read(spark, root, upto_run), stage_dir=stage_dir, with_hourly=with_hourly)
