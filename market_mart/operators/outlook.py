"""What signals, sentiment and other assets say about an asset's returns.

All operators take the daily fact with unrounded doubles, one row per symbol and date.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HORIZONS = (1, 7, 30)
WINDOW_DAYS, LEAST_PAIRS = 30, 5
PARTNERS, LEAST_COMMON_DAYS = 5, 30
# Assets of either side of a block of correlations; a task holds two such groups.
BLOCK_ASSETS = 256


def forward_returns(d: DataFrame) -> DataFrame:
    """Per signal, state and horizon: count, mean and positive share of the returns that follow, over all symbols.

    The horizon counts the symbol's rows. Missing closes take the last known one; there is no
    return without a close or from a close of 0. States that are NULL are skipped.
    """
    w = Window.partitionBy("symbol").orderBy("date")
    d = d.withColumn("filled", F.last("close", ignorenulls=True).over(w))
    later = [F.struct(F.lit(h).alias("horizon"), (F.try_divide(F.lead("filled", h).over(w), F.col("filled")) - 1).alias("change")) for h in HORIZONS]
    states = {
        "trend": F.col("trend_label"),
        "rsi": F.col("rsi_signal"),
        "sentiment": F.col("fng_classification"),
        "volume": F.when(F.col("is_volume_anomaly"), "anomaly").otherwise("normal"),
    }
    signals = F.array(*[F.struct(F.lit(name).alias("signal"), state.alias("state")) for name, state in states.items()])
    d = d.select(signals.alias("signals"), F.array(*later).alias("later"))
    rows = d.select("signals", F.explode("later").alias("later")).where("later.change is not null")
    rows = rows.select(F.explode("signals").alias("of"), "later.*").where("of.state is not null")
    return rows.groupBy("of.signal", "of.state", "horizon").agg(
        F.count("*").alias("n"),
        F.avg("change").alias("avg_forward_return"),
        F.avg((F.col("change") > 0).cast("double")).alias("share_positive"),
    )


def rolling_sentiment_correlation(d: DataFrame) -> DataFrame:
    """Correlation of sentiment score and daily return over each row and the 29 before it.

    Only days with both values count. With fewer than five of them, or if all values of one
    side are equal, the correlation is NULL.
    """
    w = Window.partitionBy("symbol").orderBy("date").rowsBetween(1 - WINDOW_DAYS, 0)
    both = F.col("fng_value").isNotNull() & F.col("daily_return").isNotNull()
    d = d.select("symbol", "date", F.when(both, F.col("fng_value").cast("double")).alias("x"), F.when(both, F.col("daily_return")).alias("y"))
    varies = (F.min("x").over(w) < F.max("x").over(w)) & (F.min("y").over(w) < F.max("y").over(w))
    apart = F.stddev_samp("x").over(w) * F.stddev_samp("y").over(w)
    d = d.select("symbol", "date", F.count("x").over(w).alias("pairs"), varies.alias("varies"), F.covar_samp("x", "y").over(w).alias("together"), apart.alias("apart"))
    correlation = F.when((F.col("pairs") >= LEAST_PAIRS) & F.col("varies"), F.round(F.try_divide("together", "apart"), 4))
    return d.select("symbol", "date", "pairs", correlation.alias("correlation"))


def correlations(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common days and correlation of every row of one matrix with every row of the other; missing values are NaN.

    Correlations that aren't defined, as one side is constant on the common days, are NaN.
    """
    with np.errstate(divide="ignore", invalid="ignore"):
        centred = [side - np.nanmean(side, axis=1, keepdims=True) for side in (left, right)]
        (x, y), (has_x, has_y) = [np.nan_to_num(side) for side in centred], [(~np.isnan(side)).astype(float) for side in (left, right)]
        days = has_x @ has_y.T
        sum_x, sum_y, squares_x, squares_y = x @ has_y.T, has_x @ y.T, x**2 @ has_y.T, has_x @ (y**2).T
        spread_x, spread_y = squares_x - sum_x**2 / days, squares_y - sum_y**2 / days
        found = (x @ y.T - sum_x * sum_y / days) / np.sqrt(spread_x * spread_y)
    # Rounding can leave a little spread where there is none, so such pairs are looked at one by one.
    for i, j in zip(*np.nonzero((spread_x <= 1e-9 * squares_x) | (spread_y <= 1e-9 * squares_y))):
        common = ~np.isnan(left[i]) & ~np.isnan(right[j])
        a, b = left[i, common], right[j, common]
        constant = len(a) < 2 or np.ptp(a) == 0 or np.ptp(b) == 0
        found[i, j] = np.nan if constant else np.corrcoef(a, b)[0, 1]
    return days.astype(np.int64), found


def best_partners(rows: pd.DataFrame) -> pd.DataFrame:
    """For the assets of two groups, the best partners of each in the other group."""
    low, high = rows["low"].iloc[0], rows["high"].iloc[0]
    returns = rows.pivot(index="symbol", columns="date", values="daily_return").sort_index()
    group = rows.drop_duplicates("symbol").set_index("symbol")["own"].reindex(returns.index)
    symbols, values = returns.index.to_numpy(), returns.to_numpy(float)
    found = []
    for own, other in {(low, high), (high, low)}:
        mine, theirs = np.flatnonzero(group == own), np.flatnonzero(group == other)
        days, shares = correlations(values[mine], values[theirs])
        shares = np.sign(shares) * np.floor(np.abs(shares) * 1e6 + 0.5) / 1e6
        shares[(days < LEAST_COMMON_DAYS) | (mine[:, None] == theirs)] = np.nan
        order = np.argsort(-shares, axis=1, kind="stable")[:, :PARTNERS]  # NaN comes last, equal ones by symbol
        for i, places in enumerate(order):
            places = places[~np.isnan(shares[i, places])]
            found.append(pd.DataFrame({"symbol": symbols[mine[i]], "other_symbol": symbols[theirs[places]], "common_days": days[i, places], "correlation": shares[i, places]}))
    return pd.concat(found) if found else pd.DataFrame({"symbol": [], "other_symbol": [], "common_days": [], "correlation": []})


def co_moving_assets(d: DataFrame) -> DataFrame:
    """The five assets whose daily returns correlate most with each asset's, over at least 30 common days.

    Assets are dealt to groups, and a task correlates two groups by matrix products; only the
    best partners leave it. A negative correlation ranks last but counts.
    """
    returns = d.where("daily_return is not null").select("symbol", "date", "daily_return")
    groups = max(1, math.ceil(returns.select("symbol").distinct().count() / BLOCK_ASSETS))
    own = F.pmod(F.xxhash64("symbol"), F.lit(groups)).cast("int")
    rows = returns.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    rows = rows.select("*", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    best = rows.groupBy("low", "high").applyInPandas(best_partners, "symbol string, other_symbol string, common_days long, correlation double")
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("correlation"), "other_symbol"))
    return best.select("symbol", rank.alias("rank"), "other_symbol", "common_days", "correlation").where(F.col("rank") <= PARTNERS)


def drawdowns(d: DataFrame) -> DataFrame:
    """Each asset's deepest fall from a previous high, its dates, and how far below its high it stands now.

    Rows without a close above 0 are skipped. An asset that never fell has no dates.
    """
    w = Window.partitionBy("symbol").orderBy("date")
    back = Window.partitionBy("symbol").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    d = d.where("close > 0").select("symbol", "date", "close", F.max("close").over(w).alias("high"))
    at_high = F.when(F.col("close") == F.col("high"), F.col("date"))
    d = d.select(
        "symbol",
        "date",
        (F.col("close") / F.col("high") - 1).alias("drawdown"),
        F.last(at_high, ignorenulls=True).over(w).alias("peak"),
        F.last(at_high, ignorenulls=True).over(back).alias("recovery"),
    )
    deepest = F.min(F.struct("drawdown", "date", "peak", "recovery")).alias("deepest")
    d = d.groupBy("symbol").agg(deepest, F.max_by("drawdown", "date").alias("current_drawdown"))
    fell = F.col("deepest.drawdown") < 0
    return d.select(
        "symbol",
        F.col("deepest.drawdown").alias("max_drawdown"),
        F.when(fell, F.col("deepest.peak")).alias("peak_date"),
        F.when(fell, F.col("deepest.date")).alias("trough_date"),
        F.when(fell, F.col("deepest.recovery")).alias("recovery_date"),
        "current_drawdown",
    )
