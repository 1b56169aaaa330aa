"""OLAP cube over the wide daily table: named measures, level queries, roll-ups and pivots.

A cube query is ``filter(members).groupBy(levels).agg(measures)``, a two-phase
aggregate with map-side combining; NULL level values form their own group.
Roll-ups use Spark's ``rollup`` with ``grouping_id`` so subtotal rows are told
apart from NULL members. Pivots have fixed column lists, so no extra pass is
needed to discover the pivot values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from market_mart.functions.columns import SENTIMENT_BANDS, TREND_LABELS


def _measures() -> dict[str, Column]:
    return {
        "avg_close": F.avg("close"),
        "avg_daily_return": F.avg("daily_return"),
        "avg_volatility_7d": F.avg("volatility_7d"),
        "avg_rsi_14": F.avg("rsi_14"),
        "avg_fng_score": F.avg("fng_value"),
        "total_volume": F.sum("volume"),
        "max_daily_return": F.max("daily_return"),
        "min_daily_return": F.min("daily_return"),
        "volatility_max": F.max("volatility_7d"),
        "n": F.count(F.lit(1)),
    }


MEASURE_NAMES = (
    "avg_close",
    "avg_daily_return",
    "avg_volatility_7d",
    "avg_rsi_14",
    "avg_fng_score",
    "total_volume",
    "max_daily_return",
    "min_daily_return",
    "volatility_max",
    "n",
)


def measure(name: str) -> Column:
    """The aggregate column of a named cube measure."""
    return _measures()[name].alias(name)


def cube_query(
    wide: DataFrame,
    levels: list[str] | tuple[str, ...] = ("symbol",),
    measures: list[str] | tuple[str, ...] = MEASURE_NAMES,
    members: dict[str, list] | None = None,
) -> DataFrame:
    """Aggregate named measures by any levels, keeping only the allowed members per level."""
    df = wide
    for level, allowed in (members or {}).items():
        df = df.where(F.col(level).isin(list(allowed)))
    return df.groupBy(*levels).agg(*[measure(m) for m in measures]).select(*levels, *measures)


def cube_rollup(
    wide: DataFrame,
    levels: list[str] | tuple[str, ...] = ("symbol", "year_text", "quarter_text"),
    measures: list[str] | tuple[str, ...] = ("avg_daily_return", "n"),
) -> DataFrame:
    """Every grain from all levels down to the grand total, with grain_level 0 (finest) upwards."""
    gid = F.grouping_id(*levels)
    df = wide.rollup(*levels).agg(gid.alias("_gid"), *[measure(m) for m in measures])
    # In a roll-up the dropped levels are always the trailing ones, so the number
    # of set bits of grouping_id is the number of levels rolled up.
    grain = F.bit_count(F.col("_gid")).cast("int")
    return df.select(*levels, grain.alias("grain_level"), *measures)


def pivot_counts(result: DataFrame, index: list[str], column: str, values: list[str], count: str = "n") -> DataFrame:
    """Spread a count column over fixed pivot values, 0 where a combination is absent."""
    wide = result.groupBy(*index).pivot(column, values).agg(F.sum(count))
    return wide.fillna(0, subset=values).select(*index, *[F.col(v).cast("bigint").alias(v) for v in values])


def trend_pivot(trend_quarter: DataFrame) -> DataFrame:
    """Day counts per (symbol, quarter) with one column per trend label."""
    return pivot_counts(trend_quarter, ["symbol", "quarter_text"], "trend_label", TREND_LABELS)


def signal_trend_pivot(rsi_trend: DataFrame) -> DataFrame:
    """Day counts per RSI signal with one column per trend label, summed over assets."""
    return pivot_counts(rsi_trend, ["rsi_signal"], "trend_label", TREND_LABELS)


def mean_of_means(cell_means: DataFrame, cells: list[str], value: str = "avg_daily_return") -> DataFrame:
    """Unweighted mean over symbols of their per-cell means, and how many symbols had one."""
    return cell_means.groupBy(*cells).agg(
        F.avg(value).alias("mean_of_means"), F.count(value).alias("n_assets")
    )


# Named report queries: (levels, measures).
NAMED_QUERIES: dict[str, tuple[list[str], list[str]]] = {
    "cube_volatility_quarter": (["symbol", "quarter_text"], ["avg_volatility_7d", "avg_daily_return"]),
    "cube_sentiment_return": (["fng_label", "symbol"], ["avg_daily_return", "avg_fng_score", "avg_volatility_7d"]),
    "cube_trend_year_quarter": (["symbol", "trend_label", "year_text", "quarter_text"], ["n"]),
    "cube_trend_quarter": (["symbol", "trend_label", "quarter_text"], ["n"]),
    "cube_volume_sentiment": (["symbol", "fng_label"], ["total_volume", "avg_daily_return", "n"]),
    "cube_rsi_trend": (["symbol", "rsi_signal", "trend_label"], ["n", "avg_rsi_14", "avg_daily_return"]),
    "cube_volatility_year_quarter": (
        ["symbol", "year_text", "quarter_text"],
        ["avg_volatility_7d", "avg_daily_return", "avg_rsi_14"],
    ),
    "cube_sentiment_trend": (
        ["fng_label", "symbol", "trend_label"],
        ["avg_daily_return", "avg_volatility_7d", "avg_fng_score"],
    ),
    "cube_trend_return": (["symbol", "trend_label", "quarter_text", "year_text"], ["n", "avg_daily_return"]),
    "cube_volume_sentiment_quarter": (
        ["symbol", "fng_label", "quarter_text"],
        ["total_volume", "avg_daily_return", "n"],
    ),
    "cube_rsi_trend_quarter": (
        ["symbol", "rsi_signal", "trend_label", "quarter_text"],
        ["n", "avg_rsi_14", "avg_daily_return"],
    ),
    "cube_ml_anomaly": (
        ["is_market_anomaly_ml", "symbol"],
        ["avg_daily_return", "avg_volatility_7d", "avg_close", "n"],
    ),
    "cube_ml_anomaly_quarter": (
        ["is_market_anomaly_ml", "symbol", "quarter_text"],
        ["avg_daily_return", "avg_volatility_7d", "avg_close", "n"],
    ),
    "cube_prediction_vs_label": (
        ["predicted_fng_label_tomorrow", "fng_label", "symbol"],
        ["avg_daily_return", "avg_volatility_7d", "avg_fng_score", "n"],
    ),
    "cube_prediction_detail": (
        ["predicted_fng_label_tomorrow", "fng_label", "is_market_anomaly_ml", "symbol", "quarter_text"],
        ["avg_daily_return", "avg_volatility_7d", "avg_close", "n"],
    ),
}


def named_query(wide: DataFrame, name: str) -> DataFrame:
    """One of the named level/measure queries of ``NAMED_QUERIES``."""
    levels, measures = NAMED_QUERIES[name]
    return cube_query(wide, levels, measures)


def trend_slice(wide: DataFrame, symbol: str) -> DataFrame:
    """Day counts per trend label, year and quarter for one asset."""
    return cube_query(wide, ["trend_label", "year_text", "quarter_text"], ["n"], {"symbol": [symbol]})


def sentiment_pivot(cells: DataFrame) -> DataFrame:
    """Total volume and mean return per symbol with a column per sentiment label, NULL where there is none.

    ``cells`` holds total_volume and avg_daily_return per symbol and fng_label.
    """
    columns = []
    for prefix, value in (("volume", "total_volume"), ("return", "avg_daily_return")):
        for _, _, label, *_ in SENTIMENT_BANDS:
            name = f"{prefix}_{label.lower().replace(' ', '_')}"
            columns.append(F.max(F.when(F.col("fng_label") == label, F.col(value))).alias(name))
    return cells.groupBy("symbol").agg(*columns)
