"""Parsing of landed price responses into hourly bars.

A landed price response is one JSON document per (run, symbol, chunk) request,
holding parallel arrays: epoch-second timestamps, the open/high/low/close/volume
quote arrays and an optional adjusted-close array. Parsing is a single
``from_json`` per row plus a ``posexplode`` of the timestamp array; every other
array is read positionally with ``get``, which yields NULL for a missing array or
element, so one ragged or absent field never drops the whole bar.

Array elements are read as their JSON text and converted with ``try_cast``: a
number keeps its exact JSON value, a quoted number is read as that number, and
any other value becomes NULL without rejecting the whole document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from market_mart.functions.columns import finite

QUOTE_FIELDS = ("open", "high", "low", "close", "volume")
BAR_VALUES = ("open", "high", "low", "close", "adj_close", "volume")

_CORRUPT = "_corrupt_record"

PRICE_PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField(
            "chart",
            T.StructType(
                [
                    T.StructField(
                        "result",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("timestamp", T.ArrayType(T.StringType())),
                                    T.StructField(
                                        "indicators",
                                        T.StructType(
                                            [
                                                T.StructField(
                                                    "quote",
                                                    T.ArrayType(
                                                        T.StructType(
                                                            [
                                                                T.StructField(f, T.ArrayType(T.StringType()))
                                                                for f in QUOTE_FIELDS
                                                            ]
                                                        )
                                                    ),
                                                ),
                                                T.StructField(
                                                    "adjclose",
                                                    T.ArrayType(
                                                        T.StructType(
                                                            [T.StructField("adjclose", T.ArrayType(T.StringType()))]
                                                        )
                                                    ),
                                                ),
                                            ]
                                        ),
                                    ),
                                ]
                            )
                        ),
                    )
                ]
            ),
        ),
        T.StructField(_CORRUPT, T.StringType()),
    ]
)

# Rejection reasons, in the order they are tested.
REJECT_REASONS = ("not_json", "no_result", "empty_result", "bad_structure", "length_mismatch")

BAR_COLUMNS = (
    "run_ts",
    "symbol",
    "datetime_utc",
    "date",
    "hour",
    "open",
    "high",
    "low",
    "close",
    "adj_close",
    "volume",
)


def spread(payloads: DataFrame) -> DataFrame:
    """Spread payload rows over the cluster when they arrive in fewer partitions than cores.

    A payload table holds few, long rows (up to a fifth of a megabyte each), so a
    single file would put all JSON parsing in one task. A table already split in
    at least as many partitions as the cluster has cores is left as it is.
    """
    cores = payloads.sparkSession.sparkContext.defaultParallelism
    if payloads.rdd.getNumPartitions() < cores:
        return payloads.repartition(cores)
    return payloads


def parsed_chunks(payloads: DataFrame) -> DataFrame:
    """Payload rows with the parsed first result and the chunk's rejection reason."""
    j = F.from_json("payload", PRICE_PAYLOAD_SCHEMA, {"columnNameOfCorruptRecord": _CORRUPT})
    df = spread(payloads).select("file_name", "run_ts", "symbol", "chunk_idx", "payload", j.alias("j"))
    result = F.col("j.chart.result")
    first = F.get(result, 0)
    ts = first.getField("timestamp")
    quote = F.get(first.getField("indicators").getField("quote"), 0)
    adj = F.get(first.getField("indicators").getField("adjclose"), 0).getField("adjclose")

    def mismatched(arr: Column) -> Column:
        return arr.isNotNull() & (F.size(arr) != F.size(ts))

    length_bad = mismatched(adj)
    for f in QUOTE_FIELDS:
        length_bad = length_bad | mismatched(quote.getField(f))

    reason = (
        F.when(
            F.col(f"j.{_CORRUPT}").isNotNull() & F.try_parse_json("payload").isNull(), "not_json"
        )
        .when(result.isNull(), "no_result")
        .when(F.size(result) == 0, "empty_result")
        .when(ts.isNull() | quote.isNull(), "bad_structure")
        .when(length_bad, "length_mismatch")
    )
    return df.select(
        "file_name",
        "run_ts",
        "symbol",
        "chunk_idx",
        reason.alias("reason"),
        ts.alias("ts"),
        quote.alias("quote"),
        adj.alias("adj"),
    )


def rejected_chunks(payloads: DataFrame) -> DataFrame:
    """One row per rejected chunk: file_name, run_ts, symbol, chunk_idx, reason."""
    return (
        parsed_chunks(payloads)
        .where(F.col("reason").isNotNull())
        .select("file_name", "run_ts", "symbol", "chunk_idx", "reason")
    )


def chunk_status(payloads: DataFrame) -> DataFrame:
    """Every chunk with its reason, NULL when the chunk is accepted."""
    return parsed_chunks(payloads).select("file_name", "run_ts", "symbol", "chunk_idx", "reason")


def payload_bars(payloads: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Bars of the accepted chunks among landed price responses (see ``chunk_bars``)."""
    return chunk_bars(parsed_chunks(payloads), also)


def chunk_bars(chunks: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Bars of accepted parsed chunks in landed form (run_ts, symbol, chunk_idx, pos, datetime_utc, values).

    Values that are NaN or infinite are read as NULL; a bar whose five quote values
    are all missing is dropped. Copies of one bar across chunks are kept here, as
    they are in the landed hourly table; ``ingest_bars`` resolves them. ``also`` names
    further chunk columns to keep.
    """
    df = chunks.where(F.col("reason").isNull())
    df = df.select(
        "run_ts",
        "symbol",
        "chunk_idx",
        *also,
        "quote",
        "adj",
        F.posexplode("ts").alias("pos", "epoch"),
    ).withColumn("epoch", F.trim(F.col("epoch")).try_cast("bigint")).where(F.col("epoch").isNotNull())

    def number(arr: Column) -> Column:
        return finite(F.trim(F.get(arr, F.col("pos"))).try_cast("double"))

    values = [number(F.col("quote").getField(f)).alias(f) for f in QUOTE_FIELDS]
    values.append(number(F.col("adj")).alias("adj_close"))
    out = df.select(
        "run_ts",
        "symbol",
        "chunk_idx",
        F.col("pos").cast("int").alias("pos"),
        F.timestamp_seconds("epoch").alias("datetime_utc"),
        *values,
        *also,
    )
    return out.dropna(how="all", subset=list(QUOTE_FIELDS))


def first_bar_per_key(landed: DataFrame, keys: tuple[str, ...] = ("run_ts", "symbol", "datetime_utc")) -> DataFrame:
    """Keep, per key, the bar with the smallest (chunk_idx, pos).

    A grouped ``min`` over a struct led by (chunk_idx, pos) picks that bar in one
    aggregation with map-side partial combining; identical copies collapse.
    """
    pick = F.min(F.struct("chunk_idx", "pos", *BAR_VALUES)).alias("b")
    return landed.groupBy(*keys).agg(pick).select(*keys, *[F.col(f"b.{v}").alias(v) for v in BAR_VALUES])


def with_bar_time(df: DataFrame) -> DataFrame:
    """Add the UTC date and hour of datetime_utc and order columns as staged bars."""
    return df.withColumn("date", F.to_date("datetime_utc")).withColumn(
        "hour", F.hour("datetime_utc").cast("int")
    ).select(*BAR_COLUMNS)


def ingest_bars(payloads: DataFrame) -> DataFrame:
    """Parsed bars, one per (run_ts, symbol, datetime_utc): the first in (chunk_idx, pos) order."""
    return with_bar_time(first_bar_per_key(payload_bars(payloads)))
