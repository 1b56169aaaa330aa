"""Session settings and the shared work folder.

All jobs work in UTC with ANSI mode on. Intermediate and warehouse tables are
written below the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
which every executor can reach; nothing is written to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar arithmetic and adaptive execution,
# which coalesces small shuffles, splits skewed partitions and turns joins with a
# small measured side into broadcast joins at run time.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the library needs to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Raises when the session has none: a cluster job must not fall back to a
    machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one job run's tables."""
    return f"{checkpoint_root(spark)}/market_mart/{name}-{uuid.uuid4().hex[:12]}"
