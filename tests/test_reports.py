"""Reports on a small star with results worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from market_mart.operators import reports


@pytest.fixture(scope="module")
def star(spark):
    d = lambda x: None if x is None else Decimal(x)
    # asset, date, band, trend, close, return, volatility, rsi, anomaly, z-score
    rows = [
        (1, 20240630, 1, 1, "10", None, None, "50", False, None),
        (1, 20240701, 1, 1, "12", "0.2", "0.1", "60", True, "2.5"),
        (1, 20240702, 2, 2, "9", "-0.25", "0.3", "20", False, "0.5"),
        (2, 20240701, 1, 1, "100", "0.1", "0.2", "40", True, "-3"),
        (2, 20250101, None, 2, "110", "0.3", None, "80", False, "0"),
        (9, 20240701, 1, 1, "1", "1", "1", "1", True, "9"),
    ]
    fact = spark.createDataFrame(
        [(a, k, s, t, d(c), d(r), d(v), d(i), n, d(z)) for a, k, s, t, c, r, v, i, n, z in rows],
        "asset_key int, date_key int, sentiment_key int, trend_key int, close decimal(18,8), daily_return decimal(10,6), "
        "volatility_7d decimal(10,6), rsi_14 decimal(8,4), is_volume_anomaly boolean, volume_zscore decimal(10,6)",
    )
    keys = sorted({r[1] for r in rows})
    return {
        "fact": fact,
        "times": spark.createDataFrame([(k, k // 10000, k // 100 % 100) for k in keys], "date_key int, year int, month int"),
        "assets": spark.createDataFrame([(1, "A-USD", "A"), (2, "B-USD", None)], "asset_key int, symbol string, name string"),
        "bands": spark.createDataFrame([(1, "Fear", 25, 49), (2, "Greed", 55, 74)], "sentiment_key int, fng_label string, fng_min int, fng_max int"),
        "trends": spark.createDataFrame([(1, "neutral"), (2, "oversold")], "trend_key int, rsi_signal string"),
    }


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_monthly_volatility(star):
    summary = reports.monthly_volatility_summary(star["fact"], star["times"], star["assets"])
    assert sorted(rows(summary)) == [
        (2024, 7, "A-USD", "A", 0.2, -0.025, 40.0, 10.5, 2),
        (2024, 7, "B-USD", None, 0.2, 0.1, 40.0, 100.0, 1),
    ]
    assert rows(reports.monthly_volatility_compare(summary, ["B-USD"])) == [(2024, 7, "B-USD", 0.2, 0.1, 1)]
    direct = reports.monthly_volatility_direct(star["fact"], star["times"], star["assets"])
    assert sorted(rows(direct)) == sorted(rows(reports.monthly_volatility_from_summary(summary)))


def test_sentiment_returns(star):
    found = rows(reports.sentiment_return_report(star["fact"], star["bands"], star["assets"]))
    assert found == [("Fear", "A-USD", 0.2, None, 1), ("Fear", "B-USD", 0.1, None, 1), ("Greed", "A-USD", -0.25, None, 1)]
    summary = reports.sentiment_return_summary(star["fact"], star["bands"], star["assets"])
    assert ("Greed", 55, 74, "A-USD", -0.25, None, 0.3, 1) in rows(summary)


def test_asset_performance_puts_the_best_return_first(star):
    report = reports.asset_performance_report(reports.asset_performance_summary(star["fact"], star["assets"]))
    assert rows(report) == [
        ("B-USD", None, 100.0, 110.0, 105.0, 0.2, 0.2, 1, 2, 50.0),
        ("A-USD", "A", 9.0, 12.0, 10.3333, -0.025, 0.2, 1, 3, 33.33),
    ]


def test_ranges_and_anomalies(star):
    averages = rows(reports.asset_range_averages(star["fact"], star["assets"], 20240701, 20241231))
    assert sorted(averages) == [("A-USD", 10.5, pytest.approx(-0.025), pytest.approx(0.2)), ("B-USD", 100.0, 0.1, 0.2)]
    assert sorted(rows(reports.volume_anomaly_days(star["fact"], star["assets"]))) == [(20240701, "A-USD", 2.5), (20240701, "B-USD", -3.0)]
    calendar = reports.anomaly_calendar(star["fact"], star["times"], star["assets"])
    assert sorted(rows(calendar)) == [(2024, 7, "A-USD", 1), (2024, 7, "B-USD", 1)]


def test_signal_shares_add_up_per_asset(star):
    found = rows(reports.rsi_signal_share(star["fact"], star["assets"], star["trends"]))
    assert sorted(found) == [("A-USD", "neutral", 2, 66.67), ("A-USD", "oversold", 1, 33.33), ("B-USD", "neutral", 1, 50.0), ("B-USD", "oversold", 1, 50.0)]


def test_hourly_reports(spark):
    hours = spark.createDataFrame(
        [(1, 20241231, 2024, 5.0, 1.0), (1, 20250101, 2025, 1.0, 2.0), (1, 20250101, 2025, 3.0, None), (2, 20250101, 2025, 8.0, 7.0)],
        "asset_key int, date_key int, year int, close double, volume double",
    )
    assert rows(reports.hourly_totals(hours)) == [(4, 4.25)]
    assert rows(reports.hourly_year_totals(hours)) == [(3, 4.0)]
    assert rows(reports.hourly_asset_daily(hours)) == [(20250101, 2.0, 2.0)]
