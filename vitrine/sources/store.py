"""Where built tables live: named Parquet tables under the shared folder.

``TableStore`` writes tables by name and reads them back, which also cuts the
lineage of long plans.  Every write goes to a new version, so results that
still read an earlier one stay valid, and a stopped write changes nothing.  Counts a job must report (replaced NULLs, dropped
repeats, quarantined rows) are gathered with ``DataFrame.observe`` during the
write itself, so reporting costs no extra pass over the data.

``VersionedWarehouse`` publishes a set of tables all together or not at all:
every load writes into a fresh version folder, and only after every table is
written does it append one row to the manifest.  Readers resolve the newest
committed version from the manifest, so a load stopped half way is never seen
and a rerun replaces the previous version instead of adding to it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vitrine.session import shared_dir


def source_key(source_dir: str) -> str:
    """A short stable key naming the outputs built from one source folder."""
    return hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def observe_write(df: DataFrame, path: str, metrics: dict[str, Column] | None = None,
                  mode: str = "overwrite", partition_by: list[str] | None = None,
                  fmt: str = "parquet", options: dict[str, str] | None = None) -> dict:
    """Writes ``df`` and returns the metrics observed while writing it."""
    obs = None
    if metrics:
        obs = Observation()
        df = df.observe(obs, *[c.alias(n) for n, c in metrics.items()])
    writer = df.write.mode(mode).format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return dict(obs.get) if obs is not None else {}


class TableStore:
    """Named Parquet tables under one folder; the newest complete version of each counts."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, str] = {}

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str, area: str = "tables") -> "TableStore":
        """The store for tables built from ``source_dir``, in the shared folder."""
        return cls(spark, f"{shared_dir(spark)}/vitrine/{area}/{source_key(source_dir)}")

    def versions(self, name: str) -> "VersionedWarehouse":
        return VersionedWarehouse(self.spark, f"{self.root}/{name}")

    def begin(self, name: str) -> tuple[str, Callable[[], None]]:
        """A new folder for a table, and the call that makes it visible once it is written."""
        versions = self.versions(name)
        version = versions.new_version()
        path = versions.table_path(version, "rows")

        def commit() -> None:
            versions.commit(version, name, ["rows"])
            self._written[name] = path

        return path, commit

    def write(self, name: str, df: DataFrame, metrics: dict[str, Column] | None = None,
              partition_by: list[str] | None = None) -> dict:
        path, commit = self.begin(name)
        found = observe_write(df, path, metrics, partition_by=partition_by)
        commit()
        return found

    def read(self, name: str) -> DataFrame:
        """The version that this store wrote last, else the newest one."""
        if name in self._written:
            return self.spark.read.parquet(self._written[name])
        return self.versions(name).read("rows")

    def publish(self, name: str, df: DataFrame,
                metrics: dict[str, Column] | None = None) -> tuple[DataFrame, dict]:
        """Writes a table, then returns it read back with the observed metrics."""
        found = self.write(name, df, metrics)
        return self.read(name), found

    def log(self, job: str, metrics: dict) -> None:
        """Appends a job's reported counts to the ``load_log`` table."""
        if not metrics:
            return
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(job, k, float(v) if v is not None else None, now) for k, v in metrics.items()]
        (self.spark.createDataFrame(rows, LOG_SCHEMA)
         .coalesce(1).write.mode("append").parquet(f"{self.root}/load_log"))

    def read_log(self) -> DataFrame:
        return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/load_log")


LOG_SCHEMA = "job STRING, metric STRING, value DOUBLE, logged_at TIMESTAMP_NTZ"


# ``segments`` names, for tables that a version took over from earlier ones, the versions whose folders hold their rows.
MANIFEST_SCHEMA = ("version STRING, committed_at TIMESTAMP_NTZ, source STRING, tables ARRAY<STRING>, "
                   "segments MAP<STRING, ARRAY<STRING>>")


class VersionedWarehouse:
    """A set of tables published together, newest committed version wins."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str) -> "VersionedWarehouse":
        return cls(spark, f"{shared_dir(spark)}/vitrine/warehouse/{source_key(source_dir)}")

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/manifest"

    def new_version(self) -> str:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        return f"v{stamp}-{uuid.uuid4().hex[:8]}"

    def table_path(self, version: str, name: str) -> str:
        return f"{self.root}/{version}/{name}"

    def commit(self, version: str, source: str, tables: list[str],
               segments: dict[str, list[str]] | None = None) -> None:
        """Appends the manifest row that makes ``version`` visible to readers."""
        row = [(version, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), source, tables, segments)]
        (self.spark.createDataFrame(row, MANIFEST_SCHEMA)
         .coalesce(1).write.mode("append").parquet(self.manifest_path))

    def current(self) -> dict | None:
        """The newest committed version, or None when nothing was published."""
        try:
            manifest = self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)
            rows = manifest.orderBy(F.col("committed_at").desc(), F.col("version").desc()).take(1)
        except Exception as exc:  # no manifest yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        return rows[0].asDict() if rows else None

    def superseded(self, keep: int = 1) -> list[str]:
        """Folders of committed versions older than the newest ``keep`` that these don't read either.

        Results read earlier may still need them, so removing them is left to the
        operator of the shared folder.
        """
        if self.current() is None:
            return []
        manifest = self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)
        rows = manifest.orderBy(F.col("committed_at").desc(), F.col("version").desc()).select("version", "segments").collect()
        in_use = {v for r in rows[:keep] for versions in (r.segments or {}).values() for v in versions}
        return [f"{self.root}/{r.version}" for r in rows[keep:] if r.version not in in_use]

    def read(self, name: str, version: str | None = None) -> DataFrame:
        if version is None:
            cur = self.current()
            if cur is None:
                raise LookupError(f"nothing published under {self.root}")
            version = cur["version"]
        return self.spark.read.parquet(self.table_path(version, name))
