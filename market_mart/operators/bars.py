"""Hourly bar resolution and the daily roll-up.

Landed bars arrive run after run; every run refetches a long window, so one
(symbol, hour) is landed many times and later runs may carry revised values.

Shuffle plan: the current-bar resolution and the daily roll-up both group by
(symbol, date). ``daily_ohlcv`` therefore hash-partitions the landed rows once by
(symbol, date) and runs both aggregations inside those partitions, which costs a
single exchange of the landed rows. Partitioning by (symbol, date) rather than by
symbol keeps a hot asset spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_mart.functions.columns import finite
from market_mart.sources.price_payloads import (
    BAR_COLUMNS,
    BAR_VALUES,
    QUOTE_FIELDS,
    first_bar_per_key,
    payload_bars,
    with_bar_time,
)

LANDED_COLUMNS = ("run_ts", "symbol", "chunk_idx", "pos", "datetime_utc", *BAR_VALUES)


def clean_landed(hourly_bars: DataFrame) -> DataFrame:
    """Landed hourly rows with NaN and infinities as NULL and all-empty bars dropped."""
    df = hourly_bars.select(
        "run_ts",
        "symbol",
        "chunk_idx",
        "pos",
        "datetime_utc",
        *[finite(v).alias(v) for v in BAR_VALUES],
    )
    return df.dropna(how="all", subset=list(QUOTE_FIELDS))


def landed_bars(hourly_bars: DataFrame, price_payloads: DataFrame | None = None) -> DataFrame:
    """All landed bar rows: the hourly table plus the bars parsed from raw price responses."""
    df = clean_landed(hourly_bars)
    if price_payloads is not None:
        df = df.unionByName(payload_bars(price_payloads).select(*LANDED_COLUMNS))
    return df


def staged_bars(landed: DataFrame) -> DataFrame:
    """One bar per (run_ts, symbol, datetime_utc): the copy with the smallest (chunk_idx, pos)."""
    return with_bar_time(first_bar_per_key(landed))


def _latest_pick(values: tuple[str, ...] = BAR_VALUES) -> F.Column:
    # Greatest run_ts first; within that run the smallest (chunk_idx, pos).
    return F.max(
        F.struct(
            "run_ts",
            (-F.col("chunk_idx")).alias("nchunk"),
            (-F.col("pos")).alias("npos"),
            *values,
        )
    ).alias("b")


def current_bars_by_day(landed: DataFrame, values: tuple[str, ...] = BAR_VALUES) -> DataFrame:
    """Latest landed version of each (symbol, hour), resolved inside (symbol, date) partitions.

    One exchange hash-partitions the landed rows by (symbol, date); the struct
    maximum then orders by run_ts and takes the smallest (chunk_idx, pos) within
    that run. The result stays partitioned by (symbol, date), so a daily roll-up
    on it needs no further exchange.
    """
    df = landed.withColumn("date", F.to_date("datetime_utc")).repartition("symbol", "date")
    keys = ["symbol", "date", "datetime_utc"]
    df = df.groupBy(*keys).agg(_latest_pick(values))
    return df.select(*keys, F.col("b.run_ts").alias("run_ts"), *[F.col(f"b.{v}").alias(v) for v in values])


def current_hourly_bars(landed: DataFrame) -> DataFrame:
    """Latest landed version of each (symbol, hour): the row of the greatest run_ts,
    and within that run the copy with the smallest (chunk_idx, pos)."""
    return with_bar_time(current_bars_by_day(landed))


def roll_up_daily(bars: DataFrame) -> DataFrame:
    """Daily OHLCV per (symbol, date) from hourly bars that carry a ``date`` column.

    open is the earliest non-NULL open, close the latest non-NULL close, high and low
    the extremes, volume the sum of known volumes (0 when none is known).
    """
    ts = F.col("datetime_utc")
    return bars.groupBy("symbol", "date").agg(
        F.min_by("open", F.when(F.col("open").isNotNull(), ts)).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.when(F.col("close").isNotNull(), ts)).alias("close"),
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"),
    )


def daily_ohlcv(landed: DataFrame) -> DataFrame:
    """Daily bars from landed rows with one exchange: resolve current bars, then roll up.

    Only the five quote columns ride along; adj_close is not read for daily bars.
    """
    return roll_up_daily(current_bars_by_day(landed, QUOTE_FIELDS))


__all__ = [
    "BAR_COLUMNS",
    "clean_landed",
    "landed_bars",
    "staged_bars",
    "current_bars_by_day",
    "current_hourly_bars",
    "roll_up_daily",
    "daily_ohlcv",
]
