"""Cube and exploration queries over the daily fact.

Cube queries read the wide table (the fact joined to its four dimensions); the
queries that slice by model output use the fact with its two model columns
filled by the anomaly forest and the next-day classifier of the same build.
Exploration queries read the fact with unrounded doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from market_mart.operators import cube, outlook, profile
from market_mart.operators.star import wide_table
from market_mart.plans.build import Star, star_from_root
from market_mart.plans.model_jobs import fact_with_models, train_for
from market_mart.plans.report_queries import leading_symbols
from market_mart.session import configure, work_dir


def _wide(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    star = star_from_root(spark, root)
    return wide_table(spark, star.fact_daily, star.dim_time, star.dim_asset)


def wide_with_models(star: Star) -> DataFrame:
    """Wide table whose model columns come from a model trained on the same star."""
    model_path = work_dir(star.spark, "models") + "/next_day_sentiment"
    train_for(star, model_path)
    return wide_table(star.spark, fact_with_models(star, model_path), star.dim_time, star.dim_asset)


def _named(name: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return cube.named_query(_wide(spark, root), name)

    run.__name__ = name
    run.__doc__ = f"Cube query {name}: levels {cube.NAMED_QUERIES[name][0]}, measures {cube.NAMED_QUERIES[name][1]}."
    return run


def _named_with_models(name: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        configure(spark)
        return cube.named_query(wide_with_models(star_from_root(spark, root)), name)

    run.__name__ = name
    run.__doc__ = f"Cube query {name} over model output: levels {cube.NAMED_QUERIES[name][0]}."
    return run


def cube_query(
    spark: SparkSession,
    root: str,
    levels: list[str] | tuple[str, ...] = ("symbol",),
    members: dict[str, list] | None = None,
) -> DataFrame:
    """All named measures by the chosen levels, with an optional member filter per level."""
    return cube.cube_query(_wide(spark, root), levels, cube.MEASURE_NAMES, members)


def cube_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Mean return and day count rolled up from (symbol, year, quarter) to the grand total."""
    return cube.cube_rollup(_wide(spark, root))


cube_volatility_quarter = _named("cube_volatility_quarter")
cube_sentiment_return = _named("cube_sentiment_return")
cube_trend_year_quarter = _named("cube_trend_year_quarter")
cube_trend_quarter = _named("cube_trend_quarter")
cube_volume_sentiment = _named("cube_volume_sentiment")
cube_rsi_trend = _named("cube_rsi_trend")
cube_volatility_year_quarter = _named("cube_volatility_year_quarter")
cube_sentiment_trend = _named("cube_sentiment_trend")
cube_trend_return = _named("cube_trend_return")
cube_volume_sentiment_quarter = _named("cube_volume_sentiment_quarter")
cube_rsi_trend_quarter = _named("cube_rsi_trend_quarter")
cube_ml_anomaly = _named_with_models("cube_ml_anomaly")
cube_ml_anomaly_quarter = _named_with_models("cube_ml_anomaly_quarter")
cube_prediction_vs_label = _named_with_models("cube_prediction_vs_label")
cube_prediction_detail = _named_with_models("cube_prediction_detail")


def cube_trend_slice(spark: SparkSession, root: str, symbol: str | None = None) -> DataFrame:
    """Day counts per trend, year and quarter for one asset (default: the leading listed asset)."""
    configure(spark)
    star = star_from_root(spark, root)
    symbol = symbol if symbol is not None else leading_symbols(star, 1)[0]
    return cube.trend_slice(wide_table(spark, star.fact_daily, star.dim_time, star.dim_asset), symbol)


def cube_trend_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Per asset and quarter, day counts per trend label as columns (0 where absent)."""
    return cube.trend_pivot(cube.named_query(_wide(spark, root), "cube_trend_quarter"))


def cube_signal_trend_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Day counts per RSI signal (rows) and trend label (columns), 0 where absent."""
    return cube.signal_trend_pivot(cube.named_query(_wide(spark, root), "cube_rsi_trend"))


def cube_pivot_mean_of_means(spark: SparkSession, root: str) -> DataFrame:
    """Per (trend, RSI signal) cell, the unweighted mean over assets of their mean daily return."""
    cells = cube.named_query(_wide(spark, root), "cube_rsi_trend")
    return cube.mean_of_means(cells, ["trend_label", "rsi_signal"])


# ---------------------------------------------------------------- exploration


def _d(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return star_from_root(spark, root).daily_doubles


def missing_values(spark: SparkSession, root: str) -> DataFrame:
    """Daily fact columns with missing values, count and percentage."""
    return profile.missing_values(_d(spark, root))


def describe_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of five measures per asset."""
    return profile.describe_by_symbol(_d(spark, root))


def rows_per_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Daily fact rows per asset."""
    return profile.rows_per_symbol(_d(spark, root))


def price_series(spark: SparkSession, root: str) -> DataFrame:
    """Each asset's daily close in date order."""
    return profile.price_series(_d(spark, root))


def normalized_price(spark: SparkSession, root: str) -> DataFrame:
    """Each asset's close indexed to 100 at its first day."""
    return profile.normalized_price(_d(spark, root))


def return_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Daily return histogram per asset: 60 equal-width bins over its own range, with the mean."""
    return profile.histogram(_d(spark, root), "daily_return", 60, "mean_return")


def rsi_histogram(spark: SparkSession, root: str) -> DataFrame:
    """RSI histogram per asset: 40 equal-width bins over its own range, with the mean."""
    return profile.histogram(_d(spark, root), "rsi_14", 40, "mean_rsi")


def iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Daily-return outliers per asset by the interquartile-range rule."""
    return profile.iqr_outliers(_d(spark, root))


def volatility_boxplot(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of 7-day volatility per asset."""
    return profile.volatility_boxplot(_d(spark, root))


def monthly_volatility_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Mean 7-day volatility per calendar month and asset."""
    return profile.monthly_volatility_pivot(_d(spark, root))


def sentiment_return_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of sentiment score and daily return per asset."""
    return profile.sentiment_return_correlation(_d(spark, root))


def return_by_sentiment_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily return per asset in each sentiment band, bands as columns."""
    return profile.return_by_sentiment_pivot(_d(spark, root))


def trend_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Days per asset and trend label, 0 where absent."""
    return profile.trend_crosstab(_d(spark, root))


def anomaly_rate(spark: SparkSession, root: str) -> DataFrame:
    """Volume anomaly days, all days and anomaly percentage per asset."""
    return profile.anomaly_rate(_d(spark, root))


def feature_correlation_matrix(spark: SparkSession, root: str, symbol: str | None = None) -> DataFrame:
    """Correlation matrix of eight daily features for one asset (default: the leading listed asset)."""
    configure(spark)
    star = star_from_root(spark, root)
    symbol = symbol if symbol is not None else leading_symbols(star, 1)[0]
    return profile.feature_correlation_matrix(star.daily_doubles, symbol)


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per asset: daily and hourly fact rows, mean volatility and the span of its bars."""
    configure(spark)
    star = star_from_root(spark, root, with_hourly=True)
    return profile.dataset_summary(star.daily_doubles, star.fact_hourly, star.dim_asset, star.current_bars)


def bar_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per asset: landed hours, hours missing between its first and last bar, and its longest gap."""
    configure(spark)
    return profile.bar_coverage(star_from_root(spark, root, staged=False).current_bars)


def cube_sentiment_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Total volume and mean return of each asset in one row, with a column per sentiment label."""
    return cube.sentiment_pivot(cube_volume_sentiment(spark, root))


def signal_forward_returns(spark: SparkSession, root: str) -> DataFrame:
    """Returns over the next 1, 7 and 30 rows after each state of the trend, RSI, sentiment and volume signals."""
    return outlook.forward_returns(_d(spark, root))


def rolling_sentiment_correlation(spark: SparkSession, root: str) -> DataFrame:
    """How closely each asset's daily return moved with the sentiment score over the last 30 rows, day by day."""
    return outlook.rolling_sentiment_correlation(_d(spark, root))


def co_moving_assets(spark: SparkSession, root: str) -> DataFrame:
    """The five assets whose daily returns move most closely with each asset's own."""
    return outlook.co_moving_assets(_d(spark, root))


def drawdown_report(spark: SparkSession, root: str) -> DataFrame:
    """Each asset's deepest fall from a previous high, its peak, trough and recovery, and its present drawdown."""
    return outlook.drawdowns(_d(spark, root))
