"""Parsing of landed sentiment responses into daily scores.

A response holds ``data``: records with an epoch-second ``timestamp``, a 0-100
``value`` and a ``value_classification`` label, newest first. Numbers are read as
text and cast with ``try_cast`` so quoted and bare values parse alike and a bad
value skips only its record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from market_mart.functions.columns import normalize_label

_CORRUPT = "_corrupt_record"

SENTIMENT_PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField(
            "data",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("timestamp", T.StringType()),
                        T.StructField("value", T.StringType()),
                        T.StructField("value_classification", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField(_CORRUPT, T.StringType()),
    ]
)

SCORE_COLUMNS = ("run_ts", "date", "fng_value", "fng_classification")


def _parsed(payloads: DataFrame) -> DataFrame:
    j = F.from_json("payload", SENTIMENT_PAYLOAD_SCHEMA, {"columnNameOfCorruptRecord": _CORRUPT})
    df = payloads.select("file_name", "run_ts", "payload", j.alias("j"))
    data = F.col("j.data")
    corrupt = F.col(f"j.{_CORRUPT}").isNotNull()
    reason = (
        F.when(corrupt & F.try_parse_json("payload").isNull(), "not_json")
        .when(corrupt, "data_not_array")
        .when(data.isNull(), "no_data")
        .when(F.size(data) == 0, "empty_data")
    )
    return df.select("file_name", "run_ts", reason.alias("reason"), data.alias("data"))


def rejected_payloads(payloads: DataFrame) -> DataFrame:
    """One row per payload rejected whole: file_name, run_ts, reason."""
    return _parsed(payloads).where(F.col("reason").isNotNull()).select("file_name", "run_ts", "reason")


def score_records(payloads: DataFrame) -> DataFrame:
    """Valid records of accepted payloads with their position, before any dedupe."""
    df = _parsed(payloads).where(F.col("reason").isNull())
    df = df.select("file_name", "run_ts", F.posexplode("data").alias("pos", "rec"))
    epoch = F.trim(F.col("rec.timestamp")).try_cast("bigint")
    value = F.trim(F.col("rec.value")).try_cast("int")
    return df.select(
        "file_name",
        "run_ts",
        "pos",
        F.to_date(F.timestamp_seconds(epoch)).alias("date"),
        value.alias("fng_value"),
        normalize_label(F.col("rec.value_classification")).alias("fng_classification"),
    ).where(F.col("date").isNotNull() & F.col("fng_value").isNotNull())


def ingest_scores(payloads: DataFrame) -> DataFrame:
    """One score per (run_ts, date): the first valid record in payload order."""
    first = F.min(F.struct("file_name", "pos", "fng_value", "fng_classification")).alias("r")
    return (
        score_records(payloads)
        .groupBy("run_ts", "date")
        .agg(first)
        .select("run_ts", "date", "r.fng_value", "r.fng_classification")
    )
