"""Exploratory profiling of the daily fact: missing values, distributions, correlations.

All statistics are aggregates per symbol (a symbol's daily series is bounded by
the length of history), computed with built-in aggregates: exact ``percentile``
with linear interpolation, ``covar_samp`` and ``stddev_samp`` for Pearson
correlations guarded by ``try_divide`` so a constant series gives NULL, never an
error. Each plotted chart is returned as the table it plots.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from market_mart.functions.columns import SENTIMENT_BANDS, TREND_LABELS, pct, sentiment_band

# Columns of the daily fact profiled for missing values, then the symbol and date.
PROFILED_COLUMNS = (
    "fact_key",
    "date_key",
    "asset_key",
    "sentiment_key",
    "trend_key",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "fng_value",
    "daily_return",
    "ma7",
    "ma30",
    "volatility_7d",
    "rsi_14",
    "volume_zscore",
    "is_volume_anomaly",
    "symbol",
    "date",
)

DESCRIBED_MEASURES = ("close", "daily_return", "volatility_7d", "rsi_14", "volume")

CORRELATION_FEATURES = ("close", "daily_return", "ma7", "ma30", "volatility_7d", "rsi_14", "fng_value", "volume_zscore")


def correlation(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation as an aggregate: NULL below two pairs or for a constant side."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def _r(c: Column, scale: int) -> Column:
    return F.round(c, scale).cast("double")


def missing_values(d: DataFrame, columns: tuple[str, ...] = PROFILED_COLUMNS) -> DataFrame:
    """Columns with missing values: count and percentage of all rows."""
    agg = d.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing")) for c in columns])
    long = agg.select("_rows", F.explode(pairs).alias("m")).select("_rows", "m.column_name", "m.missing")
    return long.where(F.col("missing") > 0).select("column_name", "missing", pct("missing", "_rows").alias("pct"))


def _long_measures(d: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    return d.select("symbol", F.explode(pairs).alias("p")).select("symbol", "p.measure", "p.value")


def describe_by_symbol(d: DataFrame, measures: tuple[str, ...] = DESCRIBED_MEASURES) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per symbol and measure."""
    long = _long_measures(d, measures)
    q = F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    agg = long.groupBy("symbol", "measure").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        q.alias("q"),
        F.max("value").alias("max"),
    )
    return agg.select(
        "symbol",
        "measure",
        "count",
        _r(F.col("mean"), 4).alias("mean"),
        _r(F.col("std"), 4).alias("std"),
        _r(F.col("min"), 4).alias("min"),
        _r(F.col("q")[0], 4).alias("q25"),
        _r(F.col("q")[1], 4).alias("q50"),
        _r(F.col("q")[2], 4).alias("q75"),
        _r(F.col("max"), 4).alias("max"),
    )


def rows_per_symbol(d: DataFrame) -> DataFrame:
    """Daily rows per symbol."""
    return d.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows"))


def price_series(d: DataFrame) -> DataFrame:
    """Each symbol's daily close in date order (a global sort, for a final report)."""
    return d.select("symbol", "date", "close").orderBy("symbol", "date")


def normalized_price(d: DataFrame) -> DataFrame:
    """close / the close on the symbol's earliest date * 100."""
    w = Window.partitionBy("symbol").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.first("close").over(w)
    index = F.when(first != 0, F.col("close") / first * 100.0)
    return d.select("symbol", "date", index.alias("close_index"))


def histogram(d: DataFrame, column: str, bins: int, mean_name: str) -> DataFrame:
    """Equal-width histogram per symbol over its own range; empty bins included with 0.

    Bin b covers [lo + (b-1)w, lo + bw); the last bin also holds the maximum. A
    constant series uses lo - 0.5 and hi + 0.5.
    """
    values = d.select("symbol", F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    stats = values.groupBy("symbol").agg(F.min("v").alias("lo0"), F.max("v").alias("hi0"), F.avg("v").alias("mean"))
    same = F.col("lo0") == F.col("hi0")
    stats = stats.select(
        "symbol",
        "mean",
        F.when(same, F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(same, F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    b = F.least(F.floor((F.col("v") - F.col("lo")) / F.col("w")).cast("int") + 1, F.lit(bins))
    counts = values.join(stats, "symbol").select("symbol", b.alias("bin")).groupBy("symbol", "bin").agg(
        F.count(F.lit(1)).alias("count")
    )
    grid = stats.select("symbol", "lo", "w", "mean", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, ["symbol", "bin"], "left")
    return out.select(
        "symbol",
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_start"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_end"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.col("mean").alias(mean_name),
    )


def _quartiles(d: DataFrame, column: str) -> DataFrame:
    """Per-symbol q1, median, q3 joined to each non-NULL value."""
    values = d.select("symbol", F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    w = Window.partitionBy("symbol")
    q = F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).over(w)
    return values.withColumn("q", q).select(
        "symbol", "v", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")
    )


def iqr_outliers(d: DataFrame, column: str = "daily_return") -> DataFrame:
    """Values strictly outside Q1 - 1.5 IQR and Q3 + 1.5 IQR per symbol."""
    v = _quartiles(d, column)
    iqr = F.col("q3") - F.col("q1")
    outside = (F.col("v") < F.col("q1") - 1.5 * iqr) | (F.col("v") > F.col("q3") + 1.5 * iqr)
    agg = v.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.first("q1").alias("q1"),
        F.first("q3").alias("q3"),
        F.count_if(outside).alias("outliers"),
    )
    return agg.select("symbol", "n", "q1", "q3", "outliers", pct("outliers", "n").alias("pct"))


def volatility_boxplot(d: DataFrame, column: str = "volatility_7d") -> DataFrame:
    """Quartiles, whiskers (furthest values inside the fences) and outlier count per symbol."""
    v = _quartiles(d, column)
    iqr = F.col("q3") - F.col("q1")
    lo, hi = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    return v.groupBy("symbol").agg(
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(F.col("v") >= lo, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= hi, F.col("v"))).alias("upper_whisker"),
        F.count_if((F.col("v") < lo) | (F.col("v") > hi)).alias("outliers"),
    )


def monthly_volatility_pivot(d: DataFrame) -> DataFrame:
    """Mean volatility per calendar month and symbol (the long form of the month x symbol pivot)."""
    return d.groupBy(F.date_format("date", "yyyy-MM").alias("year_month"), "symbol").agg(
        _r(F.avg("volatility_7d"), 4).alias("avg_volatility")
    )


def sentiment_return_correlation(d: DataFrame) -> DataFrame:
    """Pearson correlation of score and daily return per symbol over complete pairs."""
    both = d.where(F.col("fng_value").isNotNull() & F.col("daily_return").isNotNull())
    x, y = F.col("fng_value").cast("double"), F.col("daily_return")
    return both.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("pairs"), _r(correlation(x, y), 4).alias("correlation")
    )


BAND_CODES = [code for _, code, _, _, _ in SENTIMENT_BANDS]


def return_by_sentiment_pivot(d: DataFrame) -> DataFrame:
    """Mean daily return per symbol in each of the five bands, bands as columns in band order."""
    df = d.withColumn("_band", sentiment_band("fng_value"))
    wide = df.groupBy("symbol").pivot("_band", BAND_CODES).agg(_r(F.avg("daily_return"), 4))
    return wide.select("symbol", *BAND_CODES)


def trend_crosstab(d: DataFrame) -> DataFrame:
    """Days per symbol and trend label, 0 where absent."""
    wide = d.groupBy("symbol").pivot("trend_label", TREND_LABELS).agg(F.count(F.lit(1)))
    return wide.fillna(0, subset=TREND_LABELS).select("symbol", *[F.col(t).cast("bigint").alias(t) for t in TREND_LABELS])


def anomaly_rate(d: DataFrame) -> DataFrame:
    """Volume anomaly days, all days and their percentage per symbol."""
    agg = d.groupBy("symbol").agg(
        F.count_if(F.col("is_volume_anomaly")).alias("anomaly_days"), F.count(F.lit(1)).alias("total_days")
    )
    return agg.select("symbol", "anomaly_days", "total_days", pct("anomaly_days", "total_days").alias("pct"))


def feature_correlation_matrix(d: DataFrame, symbol: str, features: tuple[str, ...] = CORRELATION_FEATURES) -> DataFrame:
    """All ordered feature pairs' correlation for one symbol over rows complete in every feature."""
    rows = d.where(F.col("symbol") == F.lit(symbol)).select(*[F.col(f).cast("double").alias(f) for f in features])
    rows = rows.dropna(how="any")
    pairs = list(product(features, features))
    agg = rows.agg(*[correlation(x, y).alias(f"c{i}") for i, (x, y) in enumerate(pairs)])
    cells = F.array(
        *[
            F.struct(F.lit(x).alias("feature_x"), F.lit(y).alias("feature_y"), _r(F.col(f"c{i}"), 2).alias("correlation"))
            for i, (x, y) in enumerate(pairs)
        ]
    )
    return agg.select(F.explode(cells).alias("c")).select("c.feature_x", "c.feature_y", "c.correlation")


def dataset_summary(d: DataFrame, hourly_fact: DataFrame, assets: DataFrame, current_bars: DataFrame) -> DataFrame:
    """Per symbol: daily and hourly fact rows, mean volatility and the span of its current bars."""
    daily = d.groupBy("symbol").agg(F.count(F.lit(1)).alias("daily_rows"), F.avg("volatility_7d").alias("avg_volatility"))
    hourly = (
        hourly_fact.groupBy("asset_key")
        .agg(F.count(F.lit(1)).alias("hourly_rows"))
        .join(assets.select("asset_key", "symbol"), "asset_key")
        .select("symbol", "hourly_rows")
    )
    span = current_bars.groupBy("symbol").agg(
        F.min("datetime_utc").alias("first_bar"), F.max("datetime_utc").alias("last_bar")
    )
    out = daily.join(hourly, "symbol", "left").join(span, "symbol", "left")
    return out.select(
        "symbol",
        "daily_rows",
        F.coalesce("hourly_rows", F.lit(0)).cast("bigint").alias("hourly_rows"),
        "avg_volatility",
        "first_bar",
        "last_bar",
    )


def bar_coverage(current_bars: DataFrame) -> DataFrame:
    """Per symbol: landed hours against the hours between its first and last bar, and the longest gap.

    Gaps between runs leave hours that were never landed. Missing hours come from
    per-symbol counts alone; the longest gap needs bar order, which is resolved
    inside (symbol, date) partitions (at most a day of bars each, so a hot asset
    never lands in one task) and then across consecutive days on the small daily
    series of first and last bar.
    """
    hours = current_bars.select("symbol", F.date_trunc("hour", "datetime_utc").alias("h")).distinct()
    hours = hours.withColumn("date", F.to_date("h")).withColumn("t", F.unix_timestamp("h"))
    in_day = Window.partitionBy("symbol", "date").orderBy("t")
    gaps = hours.withColumn("gap", (F.col("t") - F.lag("t").over(in_day)) / 3600 - 1)
    per_day = gaps.groupBy("symbol", "date").agg(
        F.min("t").alias("first_t"), F.max("t").alias("last_t"), F.count(F.lit(1)).alias("n"), F.max("gap").alias("gap")
    )
    across = Window.partitionBy("symbol").orderBy("date")
    per_day = per_day.withColumn("cross_gap", (F.col("first_t") - F.lag("last_t").over(across)) / 3600 - 1)
    out = per_day.groupBy("symbol").agg(
        F.min("first_t").alias("first_t"),
        F.max("last_t").alias("last_t"),
        F.sum("n").alias("bars"),
        F.greatest(F.coalesce(F.max("gap"), F.lit(0.0)), F.coalesce(F.max("cross_gap"), F.lit(0.0))).alias("longest_gap"),
    )
    expected = ((F.col("last_t") - F.col("first_t")) / 3600 + 1).cast("bigint")
    return out.select(
        "symbol",
        F.timestamp_seconds("first_t").alias("first_bar"),
        F.timestamp_seconds("last_t").alias("last_bar"),
        F.col("bars").cast("bigint").alias("bars"),
        expected.alias("expected_hours"),
        (expected - F.col("bars")).alias("missing_hours"),
        pct(F.col("bars"), expected).alias("coverage_pct"),
        F.col("longest_gap").cast("bigint").alias("longest_gap_hours"),
    )
