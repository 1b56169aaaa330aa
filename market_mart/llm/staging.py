"""Written intermediate tables and size-checked broadcasts for the operators of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_mart.session import work_dir

# A side of a join is broadcast only after its rows were counted against this limit
# (a few dozen bytes each); a larger side is joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def save(df: DataFrame, name: str) -> DataFrame:
    """Write a frame below the shared checkpoint folder and read it back, which cuts its lineage."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """A written frame, marked for broadcast if it has at most ``limit`` rows."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df
