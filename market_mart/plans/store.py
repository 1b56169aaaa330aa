"""Storage of snapshots and warehouse tables on a shared file system.

Snapshots are written per run under ``<table>/run_ts=<run>/``; rewriting a run
replaces only its own folder, so a rerun is idempotent.

Warehouse tables are versioned Parquet folders. Data lives in per-partition
folders (``data/<partition>/<version-id>/``); a small JSON manifest lists the
folder that holds each partition. A merge writes new folders only for the
partitions it touches and then publishes a new manifest with one atomic rename,
so readers see either the previous or the new table, never a partial merge, and
untouched partitions are never rewritten. One writer per table is assumed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text layout of timestamps in CSV snapshots: ISO 8601 with an explicit UTC offset.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


# ---------------------------------------------------------------- file system


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, then move it into place with a rename."""
    fs, final = _path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(final.getParent(), f".tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, final):
        raise RuntimeError(f"could not publish {path}; another writer may have committed it")


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _path(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


# ---------------------------------------------------------------- snapshots


def run_folder(base: str, table: str, run_ts: str) -> str:
    return f"{base.rstrip('/')}/{table}/run_ts={run_ts}"


def write_snapshot(df: DataFrame, base: str, table: str, run_ts: str) -> str:
    """Write one table's Parquet snapshot for a run and return its folder."""
    path = run_folder(base, table, run_ts)
    df.write.mode("overwrite").parquet(path)
    return path


def run_concurrently(tasks: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent Spark actions from parallel threads; returns name → result.

    Small writes (dimensions, summaries) then share the cluster with the large
    ones instead of queueing behind them.
    """
    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def snapshot_star(star, base: str, run_ts: str) -> dict[str, str]:
    """Write the six star tables under ``run_ts``; returns table → folder."""
    frames = star.tables()
    return run_concurrently(
        {name: (lambda n=name, df=df: write_snapshot(df, base, n, run_ts)) for name, df in frames.items()}
    )


def write_runs(df: DataFrame, base: str, table: str, fmt: str = "parquet") -> str:
    """Write a table partitioned by run_ts, replacing only the runs present in ``df``.

    Runs without rows get no folder.
    """
    path = f"{base.rstrip('/')}/{table}"
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_ts")
    if fmt == "csv":
        # The writer trims values by default, which would change symbols that have outer spaces.
        writer = writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        writer.option("header", True).option("timestampFormat", CSV_TIMESTAMP_FORMAT).csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        writer.parquet(path)
    return path


def read_runs_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a run-partitioned CSV snapshot with a declared schema (run_ts included)."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def latest_run(spark: SparkSession, path: str, fmt: str = "parquet") -> str:
    """The greatest run_ts folder below ``path`` that holds at least one row."""
    runs = sorted(
        (n.split("=", 1)[1] for n in list_names(spark, path) if n.startswith("run_ts=")), reverse=True
    )
    for run in runs:
        folder = f"{path.rstrip('/')}/run_ts={run}"
        reader = spark.read.option("header", True) if fmt == "csv" else spark.read
        frame = reader.csv(folder) if fmt == "csv" else reader.parquet(folder)
        if frame.limit(1).count() > 0:
            return run
    raise FileNotFoundError(f"no snapshot with rows below {path}")


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the newest run that has any, with their run_ts; raises when there is none."""
    run = latest_run(spark, path)
    return spark.read.parquet(path).where(F.col("run_ts") == F.lit(run))


# ---------------------------------------------------------------- versioned tables


class VersionedTable:
    """A warehouse table published through numbered manifests.

    ``partition_by`` is an optional column expression (for example the year of a
    date key); each distinct value is stored in its own folder, and merges rewrite
    only the folders of the values they touch.
    """

    def __init__(
        self, spark: SparkSession, root: str, partition_by: Column | None = None, pinned: int | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_by = partition_by
        # With ``pinned``, reads and merges start from that version rather than the
        # newest manifest; a warehouse commit pins every table of a consistent state.
        self.pinned = pinned

    @property
    def _manifests(self) -> str:
        return f"{self.root}/_manifests"

    def latest_version(self) -> int:
        """The highest manifest number written, committed to a warehouse state or not."""
        names = [n for n in list_names(self.spark, self._manifests) if n.endswith(".json")]
        return max((int(n[:-5]) for n in names), default=0)

    def current_version(self) -> int:
        """The version reads start from: the pinned one, else the newest."""
        return self.pinned if self.pinned is not None else self.latest_version()

    def manifest(self, version: int | None = None) -> dict:
        version = self.current_version() if version is None else version
        if version == 0:
            return {"partitions": {}, "schema": None}
        return json.loads(read_text(self.spark, f"{self._manifests}/{version:08d}.json"))

    def exists(self) -> bool:
        return self.current_version() > 0

    def schema(self) -> T.StructType:
        return T.StructType.fromJson(json.loads(self.manifest()["schema"]))

    def _read(self, m: dict, keys=None) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(m["schema"]))
        paths = [f"{self.root}/{p}" for k, p in sorted(m["partitions"].items()) if keys is None or k in keys]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read(self, version: int | None = None) -> DataFrame:
        m = self.manifest(version)
        if m["schema"] is None:
            raise FileNotFoundError(f"table {self.root} has no published version")
        return self._read(m)

    def read_partitions(self, values) -> DataFrame:
        """Current rows of the given partition values only."""
        return self._read(self.manifest(), {str(v) for v in values})

    def partition_values(self, df: DataFrame) -> list:
        """Distinct partition values of a frame (a small aggregate)."""
        if self.partition_by is None:
            return ["all"]
        return [r[0] for r in df.select(self.partition_by.alias("_p")).distinct().collect()]

    def _commit(self, partitions: dict, schema: T.StructType) -> int:
        number = self.latest_version() + 1
        manifest = {"partitions": partitions, "schema": schema.json()}
        write_text(self.spark, f"{self._manifests}/{number:08d}.json", json.dumps(manifest))
        if self.pinned is not None:
            self.pinned = number
        return number

    def write(self, df: DataFrame) -> dict[str, str]:
        """Write a frame below the table's data folder, once; returns partition value → folder.

        The folders that the write leaves tell which partitions it covers. Every task writes
        its own files per value, so one year of a fact isn't written by a single task.
        """
        folder = f"data/v{self.latest_version() + 1:08d}-{uuid.uuid4().hex[:8]}"
        if self.partition_by is None:
            df.write.mode("errorifexists").option("compression", "zstd").parquet(f"{self.root}/{folder}/all")
            return {"all": f"{folder}/all"}
        writer = df.withColumn("_p", self.partition_by).write.mode("errorifexists").option("compression", "zstd")
        writer.partitionBy("_p").parquet(f"{self.root}/{folder}")
        names = [n for n in list_names(self.spark, f"{self.root}/{folder}") if n.startswith("_p=")]
        return {n[3:]: f"{folder}/{n}" for n in names}

    def publish(self, df: DataFrame, replace_all: bool = False) -> int:
        """Write ``df`` as the new contents of the partitions it covers and publish.

        With ``replace_all`` the new version holds exactly ``df``; otherwise
        partitions absent from ``df`` keep their current folders.
        """
        kept = {} if replace_all else self.manifest()["partitions"]
        return self._commit({**kept, **self.write(df)}, df.schema)

    def add_columns(self, fields: list[T.StructField]) -> int:
        """Add nullable columns by publishing a wider schema over the same data folders.

        Existing rows read NULL in the new columns; nothing is rewritten, and a
        table that already has the columns is left as it is.
        """
        schema = self.schema()
        missing = [f for f in fields if f.name not in schema.fieldNames()]
        if not missing:
            return self.current_version()
        wider = T.StructType(schema.fields + [T.StructField(f.name, f.dataType, True) for f in missing])
        return self._commit(dict(self.manifest()["partitions"]), wider)


@dataclass
class WrittenBatch:
    """Rows written below a table's data folder that no version of the table holds yet."""

    table: VersionedTable
    partitions: dict[str, str]
    schema: T.StructType

    def read(self) -> DataFrame:
        return self.table._read({"partitions": self.partitions, "schema": self.schema.json()})


def write_batch(table: VersionedTable, df: DataFrame) -> WrittenBatch:
    """Write a batch where a later ``merge_into`` can take it over without writing it again."""
    df = df.select(*table.schema().fieldNames()) if table.exists() else df
    return WrittenBatch(table, table.write(df), df.schema)


def merge_into(table: VersionedTable, batch: DataFrame | WrittenBatch, keys: list[str]) -> int:
    """Insert or replace ``batch`` rows by ``keys``; rows absent from the batch stay.

    The batch is computed and written once. Only the partitions it touches are read and
    written again; partitions that are new to the table keep the folders of the batch.
    Returns the new version number.
    """
    batch = batch if isinstance(batch, WrittenBatch) else write_batch(table, batch)
    written = dict(batch.partitions)
    if not table.exists():
        return table._commit(written, batch.schema)
    manifest = table.manifest()
    schema, stored = table.schema(), manifest["partitions"]
    touched = written.keys() & stored.keys()
    if touched:
        new = table._read({**manifest, "partitions": written}, touched)
        kept = table._read(manifest, touched).join(new.select(*keys), keys, "left_anti").select(*schema.fieldNames())
        written |= table.write(kept.unionByName(new))
    return table._commit({**stored, **written}, schema)
