"""Continuous ingestion of landed price responses with Structured Streaming.

Landed responses arrive as Parquet files of payload rows (file_name, run_ts,
symbol, chunk_idx, payload) in a landing folder. The stream parses every
micro-batch with the same functions as the batch ingestion and writes two
outputs per batch: the parsed bars in landed form (with chunk_idx and pos) and
the rejected chunks. Each batch writes to its own ``batch_id=`` folder in
overwrite mode, so a batch replayed after a restart from the checkpoint
replaces its own output: nothing is lost and nothing is written twice.

Bars of one run may arrive over many batches, so the per-key resolution (the
first bar in (chunk_idx, pos) order) is applied when the staging is read; the
result does not depend on arrival order or batch sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from market_mart.sources import price_payloads as pp

PAYLOAD_ROW_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("run_ts", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("chunk_idx", T.IntegerType()),
        T.StructField("payload", T.StringType()),
    ]
)


def _writer(staging: str, quarantine: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        bars = pp.payload_bars(batch)
        bars.write.mode("overwrite").parquet(f"{staging}/batch_id={batch_id}")
        rejected = pp.rejected_chunks(batch)
        rejected.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")

    return write_batch


def start_price_stream(
    spark: SparkSession,
    landing: str,
    staging: str,
    quarantine: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingestion stream over ``landing``; progress is kept in ``checkpoint``."""
    reader = spark.readStream.schema(PAYLOAD_ROW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing)
    writer = stream.writeStream.foreachBatch(_writer(staging, quarantine)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def staged_stream_bars(spark: SparkSession, staging: str) -> DataFrame:
    """Staged bars of every completed batch, one per (run_ts, symbol, datetime_utc)."""
    schema = T.StructType(
        [
            T.StructField("run_ts", T.StringType()),
            T.StructField("symbol", T.StringType()),
            T.StructField("chunk_idx", T.IntegerType()),
            T.StructField("pos", T.IntegerType()),
            T.StructField("datetime_utc", T.TimestampType()),
            *[T.StructField(c, T.DoubleType()) for c in ("open", "high", "low", "close", "volume", "adj_close")],
        ]
    )
    landed = spark.read.schema(schema).parquet(staging)
    return pp.with_bar_time(pp.first_bar_per_key(landed))


def quarantined_chunks(spark: SparkSession, quarantine: str) -> DataFrame:
    """Rejected chunks of every completed batch."""
    return spark.read.schema("file_name string, run_ts string, symbol string, chunk_idx int, reason string").parquet(
        quarantine
    )


__all__ = ["start_price_stream", "staged_stream_bars", "quarantined_chunks", "PAYLOAD_ROW_SCHEMA"]
