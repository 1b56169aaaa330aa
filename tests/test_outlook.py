"""Signals, correlations and drawdowns against hand-worked rows and brute force on made-up series with gaps."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest

from market_mart.operators import cube, outlook

D = (
    "symbol string, date date, close double, daily_return double, fng_value int, fng_classification string, "
    "trend_label string, rsi_signal string, is_volume_anomaly boolean"
)
DAYS = [dt.date(2025, 1, 1) + dt.timedelta(i) for i in range(80)]


def daily(spark, closes: dict[str, list], scores=None):
    rows = [
        (symbol, DAYS[i], close, None, None, (scores or {}).get(i), "bullish" if i % 2 else "bearish", "neutral", i == 0)
        for symbol, series in closes.items()
        for i, close in enumerate(series)
    ]
    return spark.createDataFrame(rows, D)


def test_forward_returns_by_hand(spark):
    """A zero close gives no return, a missing close takes the one before, a missing score skips the row."""
    d = daily(spark, {"A": [None, 10.0, None, 0.0, 5.0, 10.0]}, {1: "fear", 3: "fear", 5: "greed"})
    found = {(r.signal, r.state, r.horizon): (r.n, r.avg_forward_return, r.share_positive) for r in outlook.forward_returns(d).collect()}
    # Filled closes are -, 10, 10, 0, 5, 10; the returns after rows 1, 2 and 4 are 0, -1 and 1.
    assert found == {
        ("trend", "bullish", 1): (1, 0.0, 0.0),
        ("trend", "bearish", 1): (2, 0.0, 0.5),
        ("rsi", "neutral", 1): (3, 0.0, 1 / 3),
        ("sentiment", "fear", 1): (1, 0.0, 0.0),
        ("volume", "normal", 1): (3, 0.0, 1 / 3),
    }


def test_drawdowns_by_hand(spark):
    d = daily(spark, {"A": [10.0, 8.0, 12.0, 6.0, 9.0], "B": [1.0, None, 2.0], "C": [4.0, 4.0, 2.0, 0.0, 2.0, 4.0, 3.0], "D": [None, -1.0]})
    found = {r.symbol: tuple(r)[1:] for r in outlook.drawdowns(d).collect()}
    assert found == {
        "A": (-0.5, DAYS[2], DAYS[3], None, -0.25),
        "B": (0.0, None, None, None, 0.0),
        "C": (-0.5, DAYS[1], DAYS[2], DAYS[5], -0.25),
    }


@pytest.fixture(scope="module")
def returns() -> pd.DataFrame:
    """Made-up returns of assets that partly move together, with gaps, constant and short series."""
    rng = random.Random(4)
    market = [rng.gauss(0, 0.02) for _ in DAYS]
    rows = []
    for n in range(24):
        for i, day in enumerate(DAYS[: 25 if n == 20 else None]):
            value = 0.1 if n == 21 else market[i] * (n % 5 - 2) + rng.gauss(0, 0.01)
            if rng.random() < 0.15 or (n == 22 and i % 2) or (n == 23 and not i % 2):
                value = None
            score = None if rng.random() < 0.2 else 40 if 30 <= i < 65 else rng.randint(0, 100)
            rows.append((f"S{n:02d}", day, value, score))
    return pd.DataFrame(rows, columns=["symbol", "date", "daily_return", "fng_value"])


def frame(spark, returns: pd.DataFrame):
    rows = [(r.symbol, r.date, None, None if math.isnan(r.daily_return) else r.daily_return, None if math.isnan(r.fng_value) else int(r.fng_value), None, None, None, None) for r in returns.itertuples()]
    return spark.createDataFrame(rows, D)


def test_rolling_correlation_equals_brute_force(spark, returns):
    found = {(r.symbol, r.date): (r.pairs, r.correlation) for r in outlook.rolling_sentiment_correlation(frame(spark, returns)).collect()}
    assert len(found) == len(returns) and any(c is None and n > 5 for n, c in found.values())
    for symbol, rows in returns.groupby("symbol"):
        for i in range(len(rows)):
            pairs = rows.iloc[max(0, i - 29) : i + 1].dropna()
            n, correlation = found[symbol, rows["date"].iloc[i]]
            assert n == len(pairs)
            if n < 5 or pairs["daily_return"].nunique() == 1 or pairs["fng_value"].nunique() == 1:
                assert correlation is None
            else:
                assert correlation == pytest.approx(np.corrcoef(pairs["daily_return"], pairs["fng_value"])[0, 1], abs=1e-4)


@pytest.mark.parametrize("block", [256, 5])
def test_co_moving_assets_equal_brute_force(spark, returns, monkeypatch, block):
    """Also when the assets are dealt to several groups, so that no task sees all of them."""
    monkeypatch.setattr(outlook, "BLOCK_ASSETS", block)
    wide = returns.pivot(index="date", columns="symbol", values="daily_return")
    expected = []
    for own in wide:
        partners = []
        for other in wide:
            both = wide[[own, other]].dropna() if own != other else wide.iloc[:0]
            if len(both) >= 30 and both[own].nunique() > 1 and both[other].nunique() > 1:
                partners.append((-round(both[own].corr(both[other]), 6), other, len(both)))
        expected += [(own, rank, other, n, -c) for rank, (c, other, n) in enumerate(sorted(partners)[:5], 1)]
    found = sorted(tuple(r) for r in outlook.co_moving_assets(frame(spark, returns)).collect())
    assert [r[:4] for r in found] == [r[:4] for r in sorted(expected)]
    assert [r[4] for r in found] == pytest.approx([r[4] for r in sorted(expected)], abs=2e-6)


def test_sentiment_pivot_by_hand(spark):
    cells = [("A", "Fear", 5.0, 0.1), ("A", "Extreme Greed", 7.0, -0.2), ("A", None, 9.0, 0.3), ("B", None, 1.0, 0.0)]
    df = spark.createDataFrame(cells, "symbol string, fng_label string, total_volume double, avg_daily_return double")
    found = {r.symbol: r.asDict() for r in cube.sentiment_pivot(df).collect()}
    filled = {k: v for k, v in found["A"].items() if v is not None}
    assert filled == {"symbol": "A", "volume_fear": 5.0, "volume_extreme_greed": 7.0, "return_fear": 0.1, "return_extreme_greed": -0.2}
    assert len(found["B"]) == 11 and [v for v in found["B"].values() if v is not None] == ["B"]
