"""Readers for the landed input tables.

Each landed table is one Parquet dataset below a root folder. Readers declare
nothing beyond the path: Parquet carries the schema, and Catalyst prunes columns
and pushes filters into the scan for every query built on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

HOURLY_BARS = "hourly_bars"
PRICE_PAYLOADS = "price_payloads"
SENTIMENT_PAYLOADS = "sentiment_payloads"
ASSET_CATALOG = "asset_catalog"
RUN_AUDIT = "run_audit"
# Raw price responses of successive runs, in the order in which their files arrived.
RUN_PAYLOADS = "run_payloads"

LANDED_TABLES = (HOURLY_BARS, PRICE_PAYLOADS, SENTIMENT_PAYLOADS, ASSET_CATALOG, RUN_AUDIT)


def table_path(root: str, name: str) -> str:
    """Location of a landed table below ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table."""
    return spark.read.parquet(table_path(root, name))
