"""Comparison of a stored warehouse with what the landed runs say, and its repair.

The hours of a warehouse are compared day by day through checksums, so only the hours of days
that disagree are shuffled with their values, and only the years of such days are written again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from market_mart.functions.columns import date_key
from market_mart.operators import bars as bar_ops
from market_mart.operators.star import HOURLY_FACT_COLUMNS, fact_market_hourly
from market_mart.plans import jobs
from market_mart.plans.build import Landed, Star
from market_mart.plans.history import record_runs, staged
from market_mart.plans.store import VersionedTable, WrittenBatch, exists, merge_into
from market_mart.plans.warehouse import FACT_KEYS, Warehouse
from market_mart.session import work_dir
from market_mart.sources.price_payloads import BAR_VALUES, payload_bars

MODEL_COLUMNS = ("is_market_anomaly_ml", "predicted_fng_label_tomorrow")
BAR_DAY, FACT_DAY = ["symbol", "date"], ["asset_key", "date_key"]
STORED_BAR = ("datetime_utc", "run_ts", *BAR_VALUES)
# Spark's folder name for rows whose partition value is NULL.
NO_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def disagreements(stored: DataFrame, right: DataFrame, keys: list[str], ignore: tuple[str, ...] = ()) -> DataFrame:
    """Keys on which two tables differ: ``problem`` and, for a changed row, the names of its ``changed_columns``.

    A row is 'missing' if only ``right`` has it, 'surplus' if only ``stored`` has it. NULL equals NULL.
    """
    values = sorted(set(right.columns) - {*keys, *ignore})
    side = lambda df, name: df.select(*keys, F.struct(*values).alias(name))
    differing = [F.when(~F.col(f"stored.{c}").eqNullSafe(F.col(f"right.{c}")), F.lit(c)) for c in values]
    both = side(stored, "stored").join(side(right, "right"), keys, "full")
    problem = F.when(F.col("stored").isNull(), "missing").when(F.col("right").isNull(), "surplus").otherwise("changed")
    found = both.select(*keys, problem.alias("problem"), F.array_compact(F.array(*differing)).alias("changed_columns"))
    found = found.where((F.col("problem") != "changed") | (F.size("changed_columns") > 0))
    return found.withColumn("changed_columns", F.when(F.col("problem") == "changed", F.col("changed_columns")))


def row_checksum(columns: tuple[str, ...]) -> F.Column:
    """64-bit hash of a row's values. The hash skips NULLs, so it also covers which values are NULL."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def day_checksums(rows: DataFrame, day: list[str], checksum: F.Column) -> DataFrame:
    """Number of rows and combined checksum per day."""
    return rows.groupBy(*day).agg(F.count("*").alias("n"), F.bit_xor(checksum).alias("checksum"))


def landed_checksums(landed: DataFrame) -> DataFrame:
    """``day_checksums`` of the current bars of landed rows, found without shuffling the bars' values.

    Two rows may share run, chunk and position and still differ. Their values then decide which one
    is current, so such an hour gets a checksum that no stored bar has, and its day counts as differing.
    """
    rows = landed.select(
        "symbol", F.to_date("datetime_utc").alias("date"), "datetime_utc", "run_ts",
        (-F.col("chunk_idx")).alias("nchunk"), (-F.col("pos")).alias("npos"), row_checksum(STORED_BAR).alias("high"),
    )
    rows = rows.repartition(*BAR_DAY).withColumn("low", F.bitwise_not("high"))
    latest = [F.max(F.struct("run_ts", "nchunk", "npos", c))[c].alias(c) for c in ("high", "low")]
    hours = rows.groupBy(*BAR_DAY, "datetime_utc").agg(*latest)
    checksum = F.when(F.col("high") == F.bitwise_not("low"), F.col("high")).otherwise(F.xxhash64("high", "low"))
    return day_checksums(hours, BAR_DAY, checksum)


def day_number(day: list[str]) -> F.Column:
    """The day of an (asset, day) key as yyyyMMdd, 0 for none."""
    return F.coalesce(F.col(day[1]) if day is FACT_DAY else date_key(day[1]), F.lit(0))


def days_by_month(days: DataFrame, day: list[str]) -> DataFrame:
    """Days packed into one row per asset and month, a bit for each: small enough to be sent to every task."""
    number = day_number(day)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), number % 100)
    months = days.groupBy(F.col(day[0]).alias("asset"), F.floor(number / 100).alias("month")).agg(F.bit_or(bit).alias("days"))
    return staged(months, "differing-days")


def on_days(rows: DataFrame, months: DataFrame, day: list[str], how: str) -> DataFrame:
    """Rows of the packed days ('left_semi') or of all other days ('left_anti')."""
    number = day_number(day)
    same = F.col(day[0]).eqNullSafe(F.col("asset")) & (F.floor(number / 100) == F.col("month"))
    return rows.join(months, same & (F.getbit("days", (number % 100).cast("int")) == 1), how)


def compared_days(stored: DataFrame, right: DataFrame, day: list[str]) -> DataFrame:
    """Every day of two ``day_checksums`` and whether they disagree on it."""
    unequal = lambda c: ~F.col(f"stored.{c}").eqNullSafe(F.col(f"right.{c}"))
    same_day = reduce(lambda a, b: a & b, [~unequal(c) for c in day])
    both = stored.alias("stored").join(right.alias("right"), same_day, "full")
    return both.select(*[F.coalesce(f"stored.{c}", f"right.{c}").alias(c) for c in day], (unequal("n") | unequal("checksum")).alias("differs"))


def intact(table: VersionedTable, schema: T.StructType) -> bool:
    """Whether a table has rows of this schema and all its folders."""
    kinds = lambda s: {f.name: f.dataType for f in s}
    folders = table.manifest()["partitions"].values()
    return table.exists() and kinds(table.schema()) == kinds(schema) and all(exists(table.spark, f"{table.root}/{f}") for f in folders)


def mended(stored: VersionedTable, right: Callable[[DataFrame | None], DataFrame], checksums: DataFrame, day: list[str], values: tuple[str, ...]) -> WrittenBatch:
    """The stored rows with those of every day that disagrees with ``checksums`` replaced by the right ones.

    ``right`` gives the right rows of some packed days, or all of them for None. Years without a
    disagreement keep their files. If most days disagree, all rows are written anew.
    """
    everything = right(None)
    anew = lambda: WrittenBatch(stored, stored.write(everything), everything.schema)
    if not intact(stored, everything.schema):
        return anew()
    found = staged(compared_days(day_checksums(stored.read(), day, row_checksum(values)), checksums, day), "compared-days")
    n_days, n_differing = found.agg(F.count("*"), F.count_if("differs")).first()
    if 2 * n_differing > n_days:
        return anew()
    partitions = stored.manifest()["partitions"]
    if n_differing:
        days = found.where("differs")
        touched = {NO_PARTITION if v is None else str(v) for v in stored.partition_values(days)}
        months = days_by_month(days, day)
        kept = on_days(stored.read_partitions(touched), months, day, "left_anti")
        written = stored.write(kept.unionByName(right(months)))
        partitions = {p: folder for p, folder in partitions.items() if p not in touched} | written
    return WrittenBatch(stored, partitions, stored.schema())


def repair(wh: Warehouse, root: str) -> DataFrame:
    """Bring a warehouse to what all landed runs say and return the daily facts that were missing, surplus or outdated.

    All stored hours are compared with the landed ones, and those of days that disagree are replaced.
    Indicators look back over all history, so one lost bar can change any later day: the daily
    fact is computed anew. Readers keep the old tables until all new ones, the
    hourly fact and the summaries included, take their place at once. Model columns are not compared.
    """
    spark, name = wh.spark, "fact_market_daily"
    before = wh.table(name)
    landed = Landed.read(spark, root)
    newest = jobs.runs_before_newest(spark, root)[0]
    tx = wh.begin(empty=True)

    parsed = staged(payload_bars(landed.price_payloads).select(*bar_ops.LANDED_COLUMNS), "payload-bars")
    rows = bar_ops.clean_landed(landed.hourly_bars).unionByName(parsed)

    def right_bars(months: DataFrame | None) -> DataFrame:
        some = rows if months is None else on_days(rows.withColumn("date", F.to_date("datetime_utc")), months, BAR_DAY, "left_semi")
        return bar_ops.current_bars_by_day(some).select(*BAR_DAY, *STORED_BAR)

    merge_into(tx["current_bars"], mended(wh.table("current_bars"), right_bars, landed_checksums(rows), BAR_DAY, STORED_BAR), ["symbol", "datetime_utc"])
    bars = tx["current_bars"].read()
    tx["daily_bars"].publish(bar_ops.roll_up_daily(bars))
    record_runs(spark, tx, sorted({*landed.bar_runs(), newest}))

    star = Star(spark, landed, stage_dir=work_dir(spark, "stage"))
    star.daily = tx["daily_bars"].read()
    built = jobs.build_snapshots(wh, star, newest, wh.model())
    assets = built["dim_asset"]

    def right_hours(months: DataFrame | None) -> DataFrame:
        hours = fact_market_hourly(bars, assets)
        return hours if months is None else on_days(hours, months, FACT_DAY, "left_semi")

    checksums = day_checksums(right_hours(None), FACT_DAY, row_checksum(HOURLY_FACT_COLUMNS))
    hours = mended(wh.table("fact_market_hourly"), right_hours, checksums, FACT_DAY, HOURLY_FACT_COLUMNS)
    jobs.publish_star(tx, built, hours, star.daily, landed.asset_catalog)
    jobs.refresh(tx)
    wh.commit(tx)

    right = wh.table(name).read()
    stored = before.read() if before.exists() else right.limit(0)
    return staged(disagreements(stored, right, FACT_KEYS[name], MODEL_COLUMNS), "disagreements")
