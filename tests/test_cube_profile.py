"""Cube roll-ups and pivots, and profiling statistics on small hand-built tables."""

from __future__ import annotations

import datetime as dt

import pytest

from market_mart.operators import cube, profile


def wide(spark):
    rows = [
        ("A", "2025", "Q1", "bullish", "neutral", 1.0),
        ("A", "2025", "Q2", "bearish", "oversold", 3.0),
        ("A", None, "Q2", "bearish", "oversold", 5.0),
        ("B", "2025", "Q1", "bullish", "neutral", None),
    ]
    return spark.createDataFrame(rows, "symbol string, year_text string, quarter_text string, trend_label string, rsi_signal string, daily_return double")


def test_rollup_grains_and_null_members(spark):
    out = cube.cube_rollup(wide(spark)).collect()
    grains = {}
    for r in out:
        grains.setdefault(r.grain_level, []).append(r)
    assert len(grains[3]) == 1 and grains[3][0].n == 4
    assert {(r.symbol, r.n) for r in grains[2]} == {("A", 3), ("B", 1)}
    finest_null = [r for r in grains[0] if r.year_text is None]
    assert len(finest_null) == 1 and finest_null[0].n == 1  # a NULL member is its own group, not a subtotal


def test_trend_pivot_fills_zero(spark):
    df = spark.createDataFrame([("A", "Q1", "bullish", 2), ("A", "Q2", "bearish", 1), ("A", "Q2", None, 4)], "symbol string, quarter_text string, trend_label string, n bigint")
    got = {(r.symbol, r.quarter_text): (r.bearish, r.bullish, r.neutral) for r in cube.trend_pivot(df).collect()}
    assert got == {("A", "Q1"): (0, 2, 0), ("A", "Q2"): (1, 0, 0)}


def test_mean_of_means_is_unweighted(spark):
    cells = spark.createDataFrame([("A", "bullish", "neutral", 1, 1.0), ("B", "bullish", "neutral", 9, 3.0), ("C", "bullish", "neutral", 2, None)], "symbol string, trend_label string, rsi_signal string, n bigint, avg_daily_return double")
    row = cube.mean_of_means(cells, ["trend_label", "rsi_signal"]).collect()[0]
    assert row.mean_of_means == 2.0 and row.n_assets == 2


def d_frame(spark, values):
    rows = [("S", dt.date(2025, 1, 1) + dt.timedelta(days=i), v, v, v, v, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "symbol string, date date, close double, daily_return double, volatility_7d double, rsi_14 double, volume double")


def test_describe_quartiles(spark):
    rows = profile.describe_by_symbol(d_frame(spark, [1.0, 2.0, 4.0, 8.0])).where("measure = 'close'").collect()
    r = rows[0]
    assert (r["count"], r.q25, r.q50, r.q75, r["min"], r["max"]) == (4, 1.75, 3.0, 5.0, 1.0, 8.0)


def test_histogram_bins(spark):
    out = profile.histogram(d_frame(spark, [0.0, 0.5, 1.0]), "daily_return", 2, "mean_return").orderBy("bin").collect()
    assert [(r.bin, r["count"]) for r in out] == [(1, 1), (2, 2)]
    flat = profile.histogram(d_frame(spark, [2.0, 2.0]), "daily_return", 4, "mean_return").orderBy("bin").collect()
    assert flat[0].bin_start == pytest.approx(1.5) and flat[-1].bin_end == pytest.approx(2.5)
    assert sum(r["count"] for r in flat) == 2 and len(flat) == 4


def test_correlation_of_constant_is_null(spark):
    df = spark.createDataFrame([("S", 50, 0.1), ("S", 50, 0.2), ("S", 50, 0.3)], "symbol string, fng_value int, daily_return double")
    row = profile.sentiment_return_correlation(df).collect()[0]
    assert row.pairs == 3 and row.correlation is None


def test_iqr_outliers(spark):
    r = profile.iqr_outliers(d_frame(spark, [1.0, 2.0, 3.0, 4.0, 100.0])).collect()[0]
    assert (r.n, r.q1, r.q3, r.outliers, r.pct) == (5, 2.0, 4.0, 1, 20.0)


def test_bar_coverage_against_brute_force(spark):
    t0 = dt.datetime(2025, 1, 1, 20)
    offsets = [0, 1, 2, 5, 6, 30, 31, 32, 33]  # hours; gaps of 2 hours and of 23 hours
    rows = [("A", t0 + dt.timedelta(hours=h)) for h in offsets] + [("B", t0)]
    bars = spark.createDataFrame(rows, "symbol string, datetime_utc timestamp")
    got = {r.symbol: r for r in profile.bar_coverage(bars).collect()}
    a = got["A"]
    expected = offsets[-1] - offsets[0] + 1
    longest = max(b - a_ - 1 for a_, b in zip(offsets, offsets[1:]))
    assert (a.bars, a.expected_hours, a.missing_hours, a.longest_gap_hours) == (9, expected, expected - 9, longest)
    assert (got["B"].bars, got["B"].missing_hours, got["B"].longest_gap_hours) == (1, 0, 0)
