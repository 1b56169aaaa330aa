"""A warehouse: a folder of versioned tables with one committed state, and its audit log."""

from __future__ import annotations

import datetime as dt
import json
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from market_mart.plans import store
from market_mart.plans.report_queries import SUMMARIES
from market_mart.plans.store import VersionedTable

log = logging.getLogger(__name__)


def year_of_key() -> F.Column:
    """Calendar year of a yyyyMMdd date key: the storage partition of both facts."""
    return (F.col("date_key") / 10000).cast("int")


# Warehouse tables with their merge keys and storage partitioning.
DIMENSIONS = {
    "dim_time": ["date_key"],
    "dim_asset": ["asset_key"],
    "dim_sentiment": ["sentiment_key"],
    "dim_trend": ["trend_key"],
}
FACT_KEYS = {"fact_market_hourly": ["asset_key", "datetime_utc"], "fact_market_daily": ["asset_key", "date_key"]}
# What the loads keep to tell which days a run changes (see ``market_mart.plans.history``).
HISTORY = ("current_bars", "daily_bars", "run_loads", "day_changes")
WAREHOUSE_TABLES = (*DIMENSIONS, *FACT_KEYS, *SUMMARIES, *HISTORY)


def partition_of(name: str) -> F.Column | None:
    """Storage partition of a table: calendar years, or one partition per load for the changes."""
    if name in FACT_KEYS:
        return year_of_key()
    if name == "day_changes":
        return F.col("load_no")
    return F.year("date") if name in ("current_bars", "daily_bars") else None


AUDIT_TABLE = "fact_etl_audit"

AUDIT_SCHEMA = (
    "audit_key bigint, run_id string, execution_date_utc timestamp, status string, duration_seconds double, "
    "rows_extracted_ohlcv bigint, rows_extracted_fng bigint, rows_transformed bigint, error_message string, "
    "created_at timestamp"
)


def run_time(run_ts: str) -> dt.datetime:
    """The UTC time named by a run_ts (yyyyMMdd'T'HHmmss'Z')."""
    return dt.datetime.strptime(run_ts, "%Y%m%dT%H%M%SZ").replace(tzinfo=dt.timezone.utc)


@dataclass
class Warehouse:
    """Location of a warehouse and access to its tables.

    The warehouse state is a numbered file naming the version of every table; a run
    publishes new table versions, then commits one new state with a rename. Readers
    go through the committed state, so a run that fails midway changes no table
    they see, and all tables they read belong to the same run.
    """

    spark: SparkSession
    root: str

    @property
    def _states(self) -> str:
        return f"{self.root}/_state"

    def state(self) -> dict[str, int]:
        """Committed version of every table (empty for a new warehouse)."""
        names = [n for n in store.list_names(self.spark, self._states) if n.endswith(".json")]
        if not names:
            return {}
        latest = max(names, key=lambda n: int(n[:-5]))
        return json.loads(store.read_text(self.spark, f"{self._states}/{latest}"))

    def table(self, name: str, version: int | None = None) -> VersionedTable:
        """A table pinned to its committed version (or ``version``)."""
        pinned = self.state().get(name, 0) if version is None else version
        return VersionedTable(self.spark, f"{self.root}/{name}", partition_of(name), pinned=pinned)

    def begin(self, empty: bool = False) -> dict[str, VersionedTable]:
        """Every table pinned to the committed state; publishing through them moves their pins.

        With ``empty`` the tables start without rows, as in a new warehouse.
        """
        state = {} if empty else self.state()
        return {name: self.table(name, state.get(name, 0)) for name in WAREHOUSE_TABLES}

    def commit(self, tables: dict[str, VersionedTable]) -> None:
        """Make the tables' current pins the warehouse state, atomically."""
        state = dict(self.state())
        state.update({name: t.pinned for name, t in tables.items() if t.pinned})
        names = [n for n in store.list_names(self.spark, self._states) if n.endswith(".json")]
        number = max((int(n[:-5]) for n in names), default=0) + 1
        store.write_text(self.spark, f"{self._states}/{number:08d}.json", json.dumps(state))

    def new_model(self) -> str:
        """An unused folder for a next-day sentiment model."""
        return f"{self.root}/_models/{uuid.uuid4().hex[:12]}"

    def use_model(self, path: str) -> None:
        """Make a saved model the one that later loads score with."""
        names = store.list_names(self.spark, f"{self.root}/_model")
        store.write_text(self.spark, f"{self.root}/_model/{len(names) + 1:08d}", path)

    def model(self) -> str | None:
        """The saved model to score with, None before the first training."""
        names = store.list_names(self.spark, f"{self.root}/_model")
        return store.read_text(self.spark, f"{self.root}/_model/{max(names)}") if names else None

    @property
    def landing(self) -> str:
        return f"{self.root}/_landing"

    @property
    def snapshots(self) -> str:
        return f"{self.root}/_snapshots"

    @property
    def audit_path(self) -> str:
        return f"{self.root}/{AUDIT_TABLE}"

    def audit(self) -> DataFrame:
        return self.spark.read.schema(AUDIT_SCHEMA).parquet(self.audit_path)

    def scan(self, name: str) -> DataFrame:
        """A whole warehouse table; when it cannot be read, its newest run snapshot instead."""
        try:
            return self.table(name).read()
        except Exception as err:  # fall back to the snapshot written by the same build
            log.warning("reading %s from its latest snapshot: %s", name, err)
            return store.latest_snapshot(self.spark, f"{self.snapshots}/{name}").drop("run_ts")

    def seed_audit(self, existing: DataFrame) -> None:
        """Start the audit log from an existing run log (once)."""
        if not store.exists(self.spark, self.audit_path):
            existing.select(*[f.name for f in self.spark.createDataFrame([], AUDIT_SCHEMA).schema]).write.parquet(
                self.audit_path
            )

    def append_audit(self, row: dict) -> None:
        """Append one audit row with a key above every existing key. Failures are only logged."""
        try:
            top = self.audit().agg(F.max("audit_key")).first()[0] if store.exists(self.spark, self.audit_path) else None
            row = dict(row, audit_key=(top or 0) + 1)
            frame = self.spark.createDataFrame([row], AUDIT_SCHEMA).withColumn("created_at", F.current_timestamp())
            frame.coalesce(1).write.mode("append").parquet(self.audit_path)
        except Exception as err:  # the audit must never change the outcome of a run
            log.error("audit write failed for %s: %s", row.get("run_id"), err)
