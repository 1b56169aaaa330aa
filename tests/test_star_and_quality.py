"""Dimensions, bands and the quality rules on small hand-built inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from market_mart.functions.columns import sentiment_band, sentiment_band_key
from market_mart.operators import star


def test_band_edges(spark):
    df = spark.createDataFrame([(v,) for v in (24, 25, 49, 50, 54, 55, 74, 75, -3, 140)], "v int")
    got = [tuple(r) for r in df.select(sentiment_band_key("v"), sentiment_band("v")).collect()]
    assert [k for k, _ in got] == [1, 2, 2, 3, 3, 4, 4, 5, 1, 5]
    assert got[0][1] == "extreme_fear" and got[-1][1] == "extreme_greed"


def test_dim_time_example(spark):
    dates = spark.createDataFrame([(dt.date(2024, 12, 30),)], "date date")
    row = star.dim_time(dates, dates).collect()[0]
    assert (row.date_key, row.year, row.quarter, row.week, row.day_of_week, row.day_name, row.is_weekend) == (
        20241230, 2024, 4, 1, 0, "Monday", False
    )


def test_dim_asset_defaults(spark):
    cat = spark.createDataFrame([("AAA-USD", None, None, 3), ("BBB-USD", " Bee ", "Stablecoin", 1)], "symbol string, name string, category string, list_rank bigint")
    got = {r.symbol: (r.asset_key, r.name, r.category) for r in star.dim_asset(cat).collect()}
    assert got == {"AAA-USD": (3, "AAA-USD", "Cryptocurrency"), "BBB-USD": (1, " Bee ", "Stablecoin")}


def test_trend_keys_alphabetical(spark):
    rows = star.dim_trend(spark).orderBy("trend_key").collect()
    assert (rows[0].trend_label, rows[0].rsi_signal) == ("bearish", "neutral")
    assert (rows[-1].trend_label, rows[-1].rsi_signal) == ("neutral", "oversold")
