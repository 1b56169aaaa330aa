"""Column expressions shared by the operators: cleaning, labels, bands and decimals.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and never cross into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five sentiment bands of the 0-100 index: key, code, display label, lowest
# and highest score of the band.
SENTIMENT_BANDS = [
    (1, "extreme_fear", "Extreme Fear", 0, 24),
    (2, "fear", "Fear", 25, 49),
    (3, "neutral", "Neutral", 50, 54),
    (4, "greed", "Greed", 55, 74),
    (5, "extreme_greed", "Extreme Greed", 75, 100),
]

# Trend labels and RSI signals; the trend dimension numbers their nine pairs
# 1-9 in alphabetical order of (trend_label, rsi_signal).
TREND_LABELS = ["bearish", "bullish", "neutral"]
RSI_SIGNALS = ["neutral", "overbought", "oversold"]
TREND_PAIRS = [(t, r) for t in TREND_LABELS for r in RSI_SIGNALS]

# Storage precision of each warehouse measure: (precision, scale).
PRICE_DECIMAL = (18, 8)
VOLUME_DECIMAL = (24, 2)
RATIO_DECIMAL = (10, 6)
RSI_DECIMAL = (8, 4)


def finite(c: Column | str) -> Column:
    """The value, or NULL when it is NaN or infinite."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def to_decimal(c: Column | str, spec: tuple[int, int]) -> Column:
    """Round half away from zero into a decimal column; NaN and infinities become NULL."""
    return finite(c).cast(f"decimal({spec[0]},{spec[1]})")


def sentiment_band(score: Column | str) -> Column:
    """Band code of a 0-100 score; scores below 0 fall in the first band, above 100 in the last."""
    s = F.col(score) if isinstance(score, str) else score
    out = None
    for _, code, _, _, high in SENTIMENT_BANDS[:-1]:
        out = F.when(s <= high, code) if out is None else out.when(s <= high, code)
    return F.when(s.isNull(), F.lit(None).cast("string")).otherwise(
        out.otherwise(SENTIMENT_BANDS[-1][1])
    )


def sentiment_band_key(score: Column | str) -> Column:
    """Band key (1-5) of a score, NULL when the score is NULL."""
    s = F.col(score) if isinstance(score, str) else score
    out = None
    for key, _, _, _, high in SENTIMENT_BANDS[:-1]:
        out = F.when(s <= high, key) if out is None else out.when(s <= high, key)
    return F.when(s.isNotNull(), out.otherwise(SENTIMENT_BANDS[-1][0]))


def normalize_label(label: Column | str) -> Column:
    """Provider label in snake case: lower-cased, spaces as '_', '' when absent."""
    c = F.col(label) if isinstance(label, str) else label
    return F.replace(F.lower(F.coalesce(c, F.lit(""))), F.lit(" "), F.lit("_"))


def trend_label(ma7: Column | str, ma30: Column | str) -> Column:
    """'bullish' / 'bearish' / 'neutral' from the two moving averages at 8 decimals."""
    a = F.round(F.col(ma7) if isinstance(ma7, str) else ma7, 8)
    b = F.round(F.col(ma30) if isinstance(ma30, str) else ma30, 8)
    return F.when(a > b, "bullish").when(a < b, "bearish").otherwise("neutral")


def rsi_signal(rsi: Column | str) -> Column:
    """'oversold' below 30, 'overbought' above 70, 'neutral' otherwise or when missing."""
    r = F.col(rsi) if isinstance(rsi, str) else rsi
    return F.when(r < 30, "oversold").when(r > 70, "overbought").otherwise("neutral")


def volume_anomaly(z: Column | str) -> Column:
    """|z| > 2, false (never NULL) when the score is missing."""
    c = F.col(z) if isinstance(z, str) else z
    return F.coalesce(F.abs(c) > 2, F.lit(False))


def date_key(d: Column | str) -> Column:
    """yyyyMMdd integer key of a date."""
    c = F.col(d) if isinstance(d, str) else d
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def round_half_up(c: Column | str, scale: int) -> Column:
    """Round a double half away from zero and keep it a double."""
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col, scale).cast("double")


def pct(part: Column | str, whole: Column | str, scale: int = 2) -> Column:
    """100 * part / whole rounded half away from zero; NULL when whole is 0."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    return F.round(F.try_divide(p.cast("decimal(38,0)") * 100, w.cast("decimal(38,0)")), scale).cast(
        "double"
    )
