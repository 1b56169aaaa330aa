"""Ingestion and staging jobs: payload parsing, quarantine, quality gate and snapshots.

Ingestion starts from landed raw responses. Each job writes what a daily run
keeps (raw payloads, parsed staging partitioned by run_ts, a quarantine of
rejected inputs) below a landing folder and returns the staged rows read back.
Writes replace only the runs present in the input, so a rerun is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from market_mart.operators import bars as bar_ops
from market_mart.operators import quality, refetch
from market_mart.plans import store
from market_mart.plans.build import Landed, star_from_root
from market_mart.plans.report_queries import write_hourly_by_year
from market_mart.plans.store import VersionedTable
from market_mart.session import configure, work_dir
from market_mart.sources import price_payloads as pp
from market_mart.sources import sentiment_payloads as sp
from market_mart.sources import tables

STAGED_BAR_SCHEMA = T.StructType(
    [
        T.StructField("run_ts", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("datetime_utc", T.TimestampType()),
        *[T.StructField(c, T.DoubleType()) for c in ("open", "high", "low", "close", "adj_close", "volume")],
    ]
)

# ---------------------------------------------------------------- operators


def missing_symbols(payloads: DataFrame, catalog: DataFrame, bars: DataFrame, status: DataFrame) -> DataFrame:
    """Configured symbols without any ingested bar in a run, with landed and rejected chunk counts.

    Runs are few (one per day); the list of runs is a small aggregate, and each
    listed symbol expands to the runs in which it yielded nothing.
    """
    runs = sorted(r[0] for r in payloads.select("run_ts").distinct().collect())
    if not runs:
        return payloads.sparkSession.createDataFrame(
            [], "run_ts string, symbol string, chunks_landed bigint, chunks_rejected bigint"
        )
    got = bars.select("symbol", "run_ts").distinct().groupBy("symbol").agg(F.collect_set("run_ts").alias("got"))
    all_runs = F.array(*[F.lit(r) for r in runs])
    missing = (
        catalog.select("symbol")
        .join(got, "symbol", "left")
        .select("symbol", F.explode(F.array_except(all_runs, F.coalesce("got", F.array().cast("array<string>")))).alias("run_ts"))
    )
    landed = status.groupBy("run_ts", "symbol").agg(
        F.count(F.lit(1)).alias("chunks_landed"), F.count_if(F.col("reason").isNotNull()).alias("chunks_rejected")
    )
    out = missing.join(landed, ["run_ts", "symbol"], "left")
    return out.select(
        "run_ts",
        "symbol",
        F.coalesce("chunks_landed", F.lit(0)).cast("bigint").alias("chunks_landed"),
        F.coalesce("chunks_rejected", F.lit(0)).cast("bigint").alias("chunks_rejected"),
    )


def ingest_prices(spark: SparkSession, payloads: DataFrame, catalog: DataFrame, landing: str) -> DataFrame:
    """Parse price responses: keep raw payloads, quarantine rejects, stage bars, report missing symbols.

    Returns the staged bars of the ingested runs, read back from staging.
    """
    store.write_runs(payloads.select("file_name", "symbol", "chunk_idx", "payload", "run_ts"), landing, "raw_price_payloads")
    status = pp.chunk_status(payloads)
    status_path = store.write_runs(status, landing, "price_chunk_status")
    status = spark.read.parquet(status_path)
    store.write_runs(status.where(F.col("reason").isNotNull()), landing, "quarantine_price_chunks")
    bars_path = store.write_runs(pp.ingest_bars(payloads), landing, "staging_hourly_bars")
    bars = spark.read.parquet(bars_path)
    store.write_runs(missing_symbols(payloads, catalog, bars, status), landing, "missing_symbols")
    runs = [r[0] for r in payloads.select("run_ts").distinct().collect()]
    return bars.where(F.col("run_ts").isin(runs)).select(*pp.BAR_COLUMNS)


def ingest_sentiment(spark: SparkSession, payloads: DataFrame, landing: str) -> DataFrame:
    """Parse sentiment responses: quarantine rejected payloads, stage one score per run and date."""
    store.write_runs(sp.rejected_payloads(payloads), landing, "quarantine_sentiment_payloads")
    path = store.write_runs(sp.ingest_scores(payloads), landing, "staging_sentiment")
    runs = [r[0] for r in payloads.select("run_ts").distinct().collect()]
    return spark.read.parquet(path).where(F.col("run_ts").isin(runs)).select(*sp.SCORE_COLUMNS)


# ---------------------------------------------------------------- queries


def ingest_price_payloads(spark: SparkSession, root: str, landing: str | None = None) -> DataFrame:
    """Parse every landed price response into staged hourly bars (one per run, symbol and hour)."""
    configure(spark)
    landing = landing or work_dir(spark, "landing")
    return ingest_prices(
        spark,
        tables.read_table(spark, root, tables.PRICE_PAYLOADS),
        tables.read_table(spark, root, tables.ASSET_CATALOG),
        landing,
    )


def ingest_sentiment_payloads(spark: SparkSession, root: str, landing: str | None = None) -> DataFrame:
    """Parse every landed sentiment response into staged daily scores (one per run and date)."""
    configure(spark)
    landing = landing or work_dir(spark, "landing")
    return ingest_sentiment(spark, tables.read_table(spark, root, tables.SENTIMENT_PAYLOADS), landing)


def rejected_price_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Price response chunks that ingestion rejects, with the first failing reason."""
    configure(spark)
    return pp.rejected_chunks(tables.read_table(spark, root, tables.PRICE_PAYLOADS))


def missing_symbol_report(spark: SparkSession, root: str) -> DataFrame:
    """Configured symbols for which a run produced no usable bars."""
    configure(spark)
    payloads = tables.read_table(spark, root, tables.PRICE_PAYLOADS)
    catalog = tables.read_table(spark, root, tables.ASSET_CATALOG)
    return missing_symbols(payloads, catalog, pp.ingest_bars(payloads), pp.chunk_status(payloads))


def gate_for(landed: Landed) -> DataFrame:
    """The extraction gate report of the given landed inputs."""
    staged = bar_ops.staged_bars(bar_ops.landed_bars(landed.hourly_bars, landed.price_payloads))
    return quality.gate_report(staged, sp.ingest_scores(landed.sentiment_payloads))


def extraction_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Extraction rules per run with violations and the run's first failing error rule."""
    configure(spark)
    return gate_for(Landed.read(spark, root))


def run_health_report(spark: SparkSession, root: str) -> DataFrame:
    """Landed bars, rejected chunks, missing symbols, gate outcome and audit status of every known run."""
    configure(spark)
    landed = Landed.read(spark, root)
    staged = bar_ops.staged_bars(bar_ops.landed_bars(landed.hourly_bars, landed.price_payloads))
    runs = landed.run_audit.select(F.date_format("execution_date_utc", "yyyyMMdd'T'HHmmss'Z'").alias("run_ts"))
    for table in (landed.hourly_bars, landed.price_payloads, landed.sentiment_payloads):
        runs = runs.union(table.select("run_ts"))
    scores, rejected = sp.ingest_scores(landed.sentiment_payloads), pp.rejected_chunks(landed.price_payloads)
    return quality.run_health(staged, scores, rejected, landed.asset_catalog, runs, landed.run_audit)


def refetch_plan(spark: SparkSession, root: str) -> DataFrame:
    """Price requests to repeat so that each configured asset's missing hours get filled."""
    configure(spark)
    landed = Landed.read(spark, root)
    runs = landed.hourly_bars.select("run_ts").union(landed.price_payloads.select("run_ts"))
    return refetch.refetch_plan(bar_ops.landed_bars(landed.hourly_bars, landed.price_payloads), runs, landed.asset_catalog)


def check_star_constraints(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Key, uniqueness, not-null, length and reference checks of the built star.

    The star is written once as a snapshot and every rule reads the written
    tables, so the hourly resolution is not recomputed per rule. The symbols of
    the landed bars are the symbols of the staged bars (staging only removes
    copies and empty bars, which the landed set also drops).
    """
    configure(spark)
    star = star_from_root(spark, root, with_hourly=True)
    out = out or work_dir(spark, "star")
    paths = store.snapshot_star(star, out, "check")
    built = {name: spark.read.parquet(path) for name, path in paths.items()}
    return quality.star_constraints(built, star.landed_bars, star.landed.asset_catalog)


def latest_snapshot(spark: SparkSession, root: str, landing: str | None = None) -> DataFrame:
    """The newest run's staged sentiment series (the greatest run_ts that has rows)."""
    configure(spark)
    landing = landing or work_dir(spark, "landing")
    ingest_sentiment(spark, tables.read_table(spark, root, tables.SENTIMENT_PAYLOADS), landing)
    return store.latest_snapshot(spark, f"{landing}/staging_sentiment").select(*sp.SCORE_COLUMNS)


def sentiment_series_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily score of the latest sentiment snapshot in date order."""
    return latest_snapshot(spark, root).select("date", "fng_value").orderBy("date")


def sentiment_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Days per provider label in the latest sentiment snapshot, most frequent first."""
    snap = latest_snapshot(spark, root)
    return snap.groupBy("fng_classification").agg(F.count(F.lit(1)).alias("days")).orderBy(F.desc("days"))


def csv_snapshot(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write staged bars and scores as headered CSV per run and read the bars back with a declared schema."""
    configure(spark)
    out = out or work_dir(spark, "csv")
    star = star_from_root(spark, root, staged=False)
    bars_path = store.write_runs(star.staged_bars.select(*STAGED_BAR_SCHEMA.fieldNames()), out, "staged_bars", "csv")
    store.write_runs(star.scores, out, "staged_sentiment", "csv")
    back = store.read_runs_csv(spark, bars_path, STAGED_BAR_SCHEMA)
    return back.select(*STAGED_BAR_SCHEMA.fieldNames())


def partition_hourly_by_year(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the hourly fact partitioned by year and read it back with its year column."""
    configure(spark)
    out = out or work_dir(spark, "hourly_by_year")
    write_hourly_by_year(star_from_root(spark, root, staged=False).fact_hourly, out)
    return spark.read.parquet(out)


ML_FIELDS = [
    T.StructField("is_market_anomaly_ml", T.BooleanType()),
    T.StructField("predicted_fng_label_tomorrow", T.StringType()),
]


def evolve_fact_schema(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Store the daily fact without the model columns, then add them in place (idempotently)."""
    configure(spark)
    warehouse = warehouse or work_dir(spark, "warehouse")
    star = star_from_root(spark, root)
    table = VersionedTable(spark, f"{warehouse}/fact_market_daily")
    table.publish(star.fact_daily.drop("is_market_anomaly_ml", "predicted_fng_label_tomorrow"), replace_all=True)
    table.add_columns(ML_FIELDS)
    table.add_columns(ML_FIELDS)
    return table.read().select("fact_key", "asset_key", "date_key", "is_market_anomaly_ml", "predicted_fng_label_tomorrow")
