"""Indicator semantics on small hand-built series, and RSI against a sequential recursion."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from market_mart.operators import bars, indicators

BASE = dt.date(2024, 1, 1)


def series(spark, values: dict[str, list], column: str = "close"):
    rows = [(sym, BASE + dt.timedelta(days=i), None if v is None else float(v)) for sym, vs in values.items() for i, v in enumerate(vs)]
    return spark.createDataFrame(rows, f"symbol string, date date, {column} double")


def by_date(df, column):
    return [r[column] for r in df.orderBy("symbol", "date").collect()]


def test_returns_forward_fill_and_zero_close(spark):
    df = indicators.add_returns_and_averages(series(spark, {"a": [1, 2, None, 4, 0, 3]}))
    assert by_date(df, "daily_return") == [None, 1.0, 0.0, 1.0, -1.0, None]


def test_volatility_needs_two_returns(spark):
    vol = by_date(indicators.add_returns_and_averages(series(spark, {"a": [100, 110, 99]})), "volatility_7d")
    assert vol[:2] == [None, None]
    assert vol[2] == pytest.approx(0.141421, abs=1e-6)


def test_moving_averages_skip_missing_closes(spark):
    df = indicators.add_returns_and_averages(series(spark, {"a": [None, 2, 4]}))
    assert by_date(df, "ma7") == [None, 2.0, 3.0]


def test_flat_series_is_neutral(spark):
    daily = series(spark, {"a": [0.1] * 60}).withColumn("open", bars.F.lit(1.0))
    for c in ("high", "low", "volume"):
        daily = daily.withColumn(c, bars.F.lit(1.0))
    out = indicators.daily_indicators(daily)
    assert set(by_date(out, "trend_label")) == {"neutral"}


def test_rsi_example_and_rising_series(spark):
    out = indicators.add_rsi(series(spark, {"ex": [10] + [11] * 13 + [10], "up": list(range(1, 31))}))
    rows = {}
    for r in out.orderBy("symbol", "date").collect():
        rows.setdefault(r.symbol, []).append((r.rsi_14, r.rsi_signal))
    assert all(v is None for v, _ in rows["ex"][:14])
    assert rows["ex"][14][0] == pytest.approx(84.2328, abs=1e-4)
    assert all(v is None and s == "neutral" for v, s in rows["up"])


def sequential_rsi(close, period=14):
    a = 1.0 / period
    g = l = None
    seen, last, out = 0, None, []
    for i, c in enumerate(close):
        if i and c is not None and close[i - 1] is not None:
            d = c - close[i - 1]
            if g is None:
                g, l = max(d, 0.0), max(-d, 0.0)
            else:
                decay = (1 - a) ** (i - last)
                w = decay / (decay + a)
                g, l = w * g + (1 - w) * max(d, 0.0), w * l + (1 - w) * max(-d, 0.0)
            seen, last = seen + 1, i
        out.append(100 - 100 / (1 + g / l) if seen >= period and l else None)
    return out


@pytest.mark.parametrize("length", [40, 2500, 12000])
def test_rsi_matches_recursion_with_gaps(spark, length):
    rnd = random.Random(length)
    price, closes = 100.0, []
    for _ in range(length):
        price *= 1 + rnd.gauss(0, 0.02)
        closes.append(None if rnd.random() < 0.07 else price)
    got = by_date(indicators.add_rsi(series(spark, {"s": closes})), "rsi_14")
    want = sequential_rsi(closes)
    assert [g is None for g in got] == [w is None for w in want]
    assert max(abs(g - w) for g, w in zip(got, want) if g is not None) < 1e-7


def test_volume_zscore_example(spark):
    out = indicators.add_volume_zscore(series(spark, {"a": [1, 1, 1, 1, 1, 100]}, "volume"))
    z = by_date(out, "volume_zscore")
    flags = by_date(out, "is_volume_anomaly")
    assert z[:5] == [None] * 5 and flags[:5] == [False] * 5
    assert z[5] == pytest.approx(2.041241, abs=1e-6) and flags[5] is True


def test_daily_rollup_example(spark):
    t0 = dt.datetime(2024, 1, 1, 0, 0)
    rows = [
        ("a", t0, None, 11.0, 9.0, 10.0, 5.0),
        ("a", t0 + dt.timedelta(hours=1), 10.0, 14.0, 10.0, 13.0, None),
        ("a", t0 + dt.timedelta(hours=2), 13.0, 13.0, 8.0, None, 7.0),
    ]
    df = spark.createDataFrame(rows, "symbol string, datetime_utc timestamp, open double, high double, low double, close double, volume double")
    out = bars.roll_up_daily(df.withColumn("date", bars.F.to_date("datetime_utc"))).collect()[0]
    assert (out.open, out.high, out.low, out.close, out.volume) == (10.0, 14.0, 8.0, 13.0, 12.0)


def test_all_missing_volume_is_zero(spark):
    t0 = dt.datetime(2024, 1, 1, 0, 0)
    df = spark.createDataFrame([("a", t0, 1.0, 1.0, 1.0, 1.0, None)], "symbol string, datetime_utc timestamp, open double, high double, low double, close double, volume double")
    assert bars.roll_up_daily(df.withColumn("date", bars.F.to_date("datetime_utc"))).collect()[0].volume == 0.0


def brute_force(closes, volumes):
    """Row-by-row indicators written from their definitions, for comparison."""
    import statistics

    out = []
    last_known, prev_known = None, None
    returns = []
    for i, (c, v) in enumerate(zip(closes, volumes)):
        prev_known = last_known
        if c is not None:
            last_known = c
        if i == 0 or last_known is None or prev_known is None or prev_known == 0:
            r = None
        else:
            r = last_known / prev_known - 1
        returns.append(r)
        win7 = [x for x in closes[max(0, i - 6): i + 1] if x is not None]
        win30 = [x for x in closes[max(0, i - 29): i + 1] if x is not None]
        rets7 = [x for x in returns[max(0, i - 6): i + 1] if x is not None]
        vols = [x for x in volumes[max(0, i - 29): i + 1] if x is not None]
        sd = statistics.stdev(vols) if len(vols) >= 2 else None
        z = (v - statistics.mean(vols)) / sd if v is not None and len(vols) >= 5 and sd else None
        out.append((
            r,
            sum(win7) / len(win7) if win7 else None,
            sum(win30) / len(win30) if win30 else None,
            statistics.stdev(rets7) if len(rets7) >= 2 else None,
            z,
        ))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_indicators_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    closes, volumes = [], []
    price = 50.0
    for i in range(120):
        kind = rnd.random()
        if kind < 0.08:
            closes.append(None)
        elif kind < 0.12:
            closes.append(0.0)
        elif 40 <= i < 55:
            closes.append(7.0)  # a flat run
        else:
            price *= 1 + rnd.gauss(0, 0.03)
            closes.append(price)
        volumes.append(None if rnd.random() < 0.1 else float(rnd.randint(0, 5) if 60 <= i < 80 else rnd.randint(1, 10**6)))
    rows = [("s", BASE + dt.timedelta(days=i), c, v) for i, (c, v) in enumerate(zip(closes, volumes))]
    daily = spark.createDataFrame(rows, "symbol string, date date, close double, volume double")
    got = indicators.add_volume_zscore(indicators.add_returns_and_averages(daily)).orderBy("date").collect()
    want = brute_force(closes, volumes)
    for g, w in zip(got, want):
        values = (g.daily_return, g.ma7, g.ma30, g.volatility_7d, g.volume_zscore)
        for a, b in zip(values, w):
            assert (a is None) == (b is None), (g, w)
            if a is not None:
                assert a == pytest.approx(b, rel=1e-9, abs=1e-9)
