"""Versioned tables: merges, partition rewrites, schema evolution and snapshots."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from market_mart.plans import store
from market_mart.plans.store import VersionedTable, merge_into


def frame(spark, rows):
    return spark.createDataFrame(rows, "asset_key bigint, date_key int, v double")


def test_merge_replaces_by_key_and_keeps_others(spark):
    root = tempfile.mkdtemp(prefix="vt-")
    t = VersionedTable(spark, root, (F.col("date_key") / 10000).cast("int"))
    merge_into(t, frame(spark, [(1, 20240101, 1.0), (1, 20250101, 2.0), (2, 20250102, 3.0)]), ["asset_key", "date_key"])
    before = dict(t.manifest()["partitions"])
    merge_into(t, frame(spark, [(1, 20250101, 9.0), (3, 20250103, 4.0)]), ["asset_key", "date_key"])
    rows = sorted(tuple(r) for r in t.read().collect())
    assert rows == [(1, 20240101, 1.0), (1, 20250101, 9.0), (2, 20250102, 3.0), (3, 20250103, 4.0)]
    after = t.manifest()["partitions"]
    assert after["2024"] == before["2024"]  # untouched partition is not rewritten
    assert after["2025"] != before["2025"]
    merge_into(t, frame(spark, [(1, 20250101, 9.0), (3, 20250103, 4.0)]), ["asset_key", "date_key"])
    assert sorted(tuple(r) for r in t.read().collect()) == rows


def test_readers_keep_their_version(spark):
    root = tempfile.mkdtemp(prefix="vt-")
    t = VersionedTable(spark, root)
    t.publish(frame(spark, [(1, 20240101, 1.0)]), replace_all=True)
    t.publish(frame(spark, [(1, 20240101, 5.0)]), replace_all=True)
    assert t.read(1).collect()[0].v == 1.0 and t.read().collect()[0].v == 5.0


def test_add_columns_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="vt-")
    t = VersionedTable(spark, root)
    t.publish(frame(spark, [(1, 20240101, 1.0)]), replace_all=True)
    extra = [T.StructField("flag", T.BooleanType())]
    v1 = t.add_columns(extra)
    v2 = t.add_columns(extra)
    assert v1 == v2
    row = t.read().collect()[0]
    assert row.flag is None and row.v == 1.0


def test_latest_snapshot_skips_empty_runs(spark):
    base = tempfile.mkdtemp(prefix="snap-")
    store.write_snapshot(frame(spark, [(1, 1, 1.0)]).withColumn("run_ts", F.lit("a")).drop("run_ts"), base, "t", "20250101T000000Z")
    store.write_snapshot(frame(spark, []), base, "t", "20250201T000000Z")
    snap = store.latest_snapshot(spark, f"{base}/t")
    assert [r.run_ts for r in snap.collect()] == ["20250101T000000Z"]
    with pytest.raises(FileNotFoundError):
        store.latest_snapshot(spark, f"{base}/none")


def test_csv_keeps_outer_spaces(spark):
    """A made-up symbol with a leading and a trailing space comes back unchanged."""
    rows = spark.createDataFrame([("r1", " B-USD ")], "run_ts string, symbol string")
    path = store.write_runs(rows, tempfile.mkdtemp(prefix="csv-"), "bars", "csv")
    schema = T.StructType().add("symbol", T.StringType()).add("run_ts", T.StringType())
    assert [r.symbol for r in store.read_runs_csv(spark, path, schema).collect()] == [" B-USD "]


def test_written_batch_is_merged_without_a_second_write(spark):
    t = VersionedTable(spark, tempfile.mkdtemp(prefix="vt-"), (F.col("date_key") / 10000).cast("int"))
    batch = store.write_batch(t, frame(spark, [(1, 20240101, 1.0), (1, 20250101, 2.0)]))
    assert not t.exists() and batch.read().count() == 2
    merge_into(t, batch, ["asset_key", "date_key"])
    assert t.manifest()["partitions"] == batch.partitions
    assert len(store.list_names(spark, f"{t.root}/data")) == 1
    merge_into(t, store.write_batch(t, frame(spark, [(1, 20250101, 9.0)])), ["asset_key", "date_key"])
    assert sorted(tuple(r) for r in t.read().collect()) == [(1, 20240101, 1.0), (1, 20250101, 9.0)]
