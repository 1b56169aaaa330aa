"""Which price requests to repeat to fill the missing hours of the configured assets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A run fetches 729 days up to its own date, in requests of 59 days.
WINDOW_DAYS, REQUEST_DAYS = 729, 59


def hours_by_day(landed: DataFrame) -> DataFrame:
    """Number of distinct full hours with a bar per symbol and date.

    A day's hours are the bits of one number, so copies of a bar collapse before the shuffle
    and no list of hours is ever built.
    """
    on_the_hour = F.col("datetime_utc") == F.date_trunc("hour", "datetime_utc")
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1), F.hour("datetime_utc")))
    days = landed.where(on_the_hour).groupBy("symbol", F.to_date("datetime_utc").alias("date")).agg(bits.alias("bits"))
    return days.select("symbol", "date", F.bit_count("bits").alias("hours"))


def refetch_plan(landed: DataFrame, runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Requests with missing hours per asset of ``catalog``, with how many hours each would fill.

    The window ends at midnight of the newest run's date (``runs`` holds ``run_ts``). Bars off
    the hour are unfinished and fill none. Without any run there is nothing to plan.
    """
    newest = runs.agg(F.max("run_ts")).first()[0]
    end = F.to_date(F.substring(F.lit(newest).cast("string"), 1, 8), "yyyyMMdd")
    start = F.date_sub(end, WINDOW_DAYS)
    request = F.floor(F.date_diff(F.col("date"), start) / REQUEST_DAYS).cast("int")
    present = hours_by_day(landed).where((F.col("date") >= start) & (F.col("date") < end))
    present = present.groupBy("symbol", request.alias("chunk_idx")).agg(F.sum("hours").alias("present"))
    numbers = F.sequence(F.lit(0), F.lit((WINDOW_DAYS - 1) // REQUEST_DAYS))
    asked = catalog.select("symbol", F.explode(F.when(end.isNotNull(), numbers)).alias("chunk_idx"))
    first = F.date_add(start, F.col("chunk_idx") * REQUEST_DAYS)
    last = F.least(F.date_add(first, REQUEST_DAYS), end)
    missing = F.date_diff(last, first) * 24 - F.coalesce("present", F.lit(0))
    planned = asked.join(present, ["symbol", "chunk_idx"], "left").select(
        "symbol", "chunk_idx", first.cast("timestamp").alias("period_start"), last.cast("timestamp").alias("period_end"), missing.cast("bigint").alias("missing_hours")
    )
    return planned.where("missing_hours > 0")
