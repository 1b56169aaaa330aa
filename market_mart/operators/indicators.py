"""Daily technical indicators per symbol.

Every indicator is a window over one series window, ``partitionBy(symbol)
.orderBy(date)``; Spark plans a single exchange and sort for all of them. Frames
count rows, not calendar days, and include the current row. A symbol's daily
series grows by one row a day, so these partitions stay small even when the
hourly input is huge.

RSI uses exponentially weighted means of gains and losses, a recursion. It is
evaluated in closed form with running window sums (see ``_ewm_columns``), so it
stays in the JVM and shares the series partitioning of the other indicators.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from market_mart.functions.columns import finite, rsi_signal, trend_label, volume_anomaly

RSI_PERIOD = 14
# Span of one rebasing segment of the weighted means, in units of the running
# log decay; exp(500) stays well inside the double range.
_EWM_SEGMENT = 500.0

DAILY_COLUMNS = ("symbol", "date", "open", "high", "low", "close", "volume")
INDICATOR_COLUMNS = (
    *DAILY_COLUMNS,
    "daily_return",
    "ma7",
    "ma30",
    "volatility_7d",
    "rsi_14",
    "volume_zscore",
    "is_volume_anomaly",
    "trend_label",
    "rsi_signal",
)


def series_window(key: str = "symbol", order: str = "date") -> Window:
    """The series window every indicator uses: one partition per symbol, in date order."""
    return Window.partitionBy(key).orderBy(order)


def _upto(w: Window) -> Window:
    """Frame from the series start to the current row."""
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def add_returns_and_averages(daily: DataFrame, forward_fill: bool = True) -> DataFrame:
    """daily_return, ma7, ma30 and volatility_7d.

    The return compares the last known close at or before each row with the one
    of the previous row (``forward_fill``); without the fill it compares raw closes.
    """
    w = series_window()
    known = F.last("close", ignorenulls=True).over(_upto(w)) if forward_fill else F.col("close")
    df = daily.withColumn("_f", known)
    ret = finite(F.try_divide(F.col("_f"), F.lag("_f").over(w)) - F.lit(1.0))
    df = df.withColumn("daily_return", ret).drop("_f")
    return (
        df.withColumn("ma7", F.avg("close").over(w.rowsBetween(-6, 0)))
        .withColumn("ma30", F.avg("close").over(w.rowsBetween(-29, 0)))
        .withColumn("volatility_7d", F.stddev_samp("daily_return").over(w.rowsBetween(-6, 0)))
    )


def add_volume_zscore(daily: DataFrame, window: int = 30, min_count: int = 5) -> DataFrame:
    """volume_zscore against the trailing ``window`` rows and the anomaly flag."""
    frame = series_window().rowsBetween(-(window - 1), 0)
    m = F.avg("volume").over(frame)
    s = F.stddev_samp("volume").over(frame)
    n = F.count("volume").over(frame)
    z = F.when((n >= min_count) & F.col("volume").isNotNull() & (s != 0), (F.col("volume") - m) / s)
    return daily.withColumn("volume_zscore", finite(z)).withColumn(
        "is_volume_anomaly", volume_anomaly("volume_zscore")
    )


def _ewm_columns(df: DataFrame, alpha: float, names: tuple[str, ...]) -> DataFrame:
    """Exponentially weighted means of the ``names`` columns with gap-aware decay.

    Each observed value x_j enters with weight c_j (1 for the first, 1 - w_j after)
    and decays by w_i at every later observation i, w = d / (d + alpha) with
    d = (1 - alpha)^k for an observation k rows after the previous one. With L the
    running sum of ln w, y_t = sum_j c_j x_j exp(L_t - L_j).

    exp(-L_j) alone would overflow on long series, so the series is cut into
    segments of 500 units of -L. Within a segment the sum is a running window sum
    rebased to the segment's top; the two previous segments enter through range
    frames over the segment number. Contributions from three or more segments back
    carry weights below exp(-1000), which is zero in double precision, so the
    result equals the sequential recursion to double precision for any length.
    """
    seg_span = _EWM_SEGMENT
    w = series_window()
    upto = _upto(w)
    have = F.col("_delta").isNotNull()
    df = df.withColumn("_rn", F.row_number().over(w))
    df = df.withColumn("_seen", F.count("_delta").over(upto))
    prev = F.max(F.when(have, F.col("_rn"))).over(w.rowsBetween(Window.unboundedPreceding, -1))
    df = df.withColumn("_k", F.col("_rn") - prev)
    decay = F.pow(F.lit(1.0 - alpha), F.col("_k"))
    weight = decay / (decay + F.lit(alpha))
    later = have & (F.col("_seen") > 1)
    df = df.withColumn("_lnw", F.when(later, F.log(weight)).otherwise(F.lit(0.0)))
    df = df.withColumn("_c", F.when(later, 1.0 - weight).when(have, F.lit(1.0)))
    df = df.withColumn("_L", F.sum("_lnw").over(upto))
    df = df.withColumn("_seg", F.floor(-F.col("_L") / seg_span).cast("long"))
    base = -F.col("_seg").cast("double") * seg_span
    in_seg = Window.partitionBy("symbol", "_seg").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    by_seg = Window.partitionBy("symbol").orderBy("_seg")
    for name in names:
        term = F.col("_c") * F.col(name)
        df = df.withColumn("_p", F.sum(term * F.exp(base - F.col("_L"))).over(in_seg))
        df = df.withColumn("_o", term * F.exp(base - seg_span - F.col("_L")))
        t1 = F.coalesce(F.sum("_o").over(by_seg.rangeBetween(-1, -1)), F.lit(0.0))
        t2 = F.coalesce(F.sum("_o").over(by_seg.rangeBetween(-2, -2)), F.lit(0.0))
        total = F.coalesce(F.col("_p"), F.lit(0.0)) + t1 + F.lit(math.exp(-seg_span)) * t2
        y = F.when(F.col("_seen") >= 1, F.exp(F.col("_L") - base) * total)
        df = df.withColumn(name + "_avg", y).drop("_p", "_o")
    return df


def add_rsi(daily: DataFrame, period: int = RSI_PERIOD) -> DataFrame:
    """rsi_14 and rsi_signal from daily closes.

    delta = close - previous close (no fill); gains and losses are averaged with
    alpha = 1/period; RSI is NULL until ``period`` deltas were seen and while the
    mean loss is 0.
    """
    alpha = 1.0 / period
    w = series_window()
    df = daily.withColumn("_delta", F.col("close") - F.lag("close").over(w))
    df = df.withColumn("_gain", F.when(F.col("_delta").isNotNull(), F.greatest("_delta", F.lit(0.0))))
    df = df.withColumn("_loss", F.when(F.col("_delta").isNotNull(), F.greatest(-F.col("_delta"), F.lit(0.0))))
    df = _ewm_columns(df, alpha, ("_gain", "_loss"))
    g, loss = F.col("_gain_avg"), F.col("_loss_avg")
    rsi = F.when((F.col("_seen") >= period) & (loss != 0), 100.0 - 100.0 / (1.0 + g / loss))
    helper = ["_delta", "_gain", "_loss", "_rn", "_seen", "_k", "_lnw", "_c", "_L", "_seg", "_gain_avg", "_loss_avg"]
    return df.withColumn("rsi_14", finite(rsi)).drop(*helper).withColumn("rsi_signal", rsi_signal("rsi_14"))


def daily_indicators(daily: DataFrame, forward_fill: bool = True) -> DataFrame:
    """Daily bars with every indicator and the trend and RSI labels; no row added or dropped."""
    df = add_returns_and_averages(daily.select(*DAILY_COLUMNS), forward_fill)
    df = add_volume_zscore(df)
    df = add_rsi(df)
    df = df.withColumn("trend_label", trend_label("ma7", "ma30"))
    return df.select(*INDICATOR_COLUMNS)


__all__ = [
    "add_returns_and_averages",
    "add_volume_zscore",
    "add_rsi",
    "daily_indicators",
    "INDICATOR_COLUMNS",
]
