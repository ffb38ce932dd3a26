"""Session defaults and the shared working folder.

Jobs that must cut lineage or publish tables write under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``).  When a session has none set, as
in a local run, a fresh private folder is created and registered once per
SparkContext.
"""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def build_session(app: str = "vitrine", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings these jobs are tuned for.

    AQE re-plans joins and coalesces shuffle partitions at runtime, skew-join
    splitting handles hot keys (one seller or zip prefix may hold a large share
    of rows), and the UI server stays off.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session; falls back to the
    context's checkpoint folder; only when both are unset in a local session
    creates a private folder and registers it as the checkpoint folder.  On a
    cluster, executors could not see such a folder, so that is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not re.match(r"local(\[|$)", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    key = sc.applicationId
    if key not in _LOCAL_FALLBACK:
        folder = tempfile.mkdtemp(prefix="vitrine-")
        sc.setCheckpointDir(folder)
        _LOCAL_FALLBACK[key] = folder
    return _LOCAL_FALLBACK[key]


def table_path(base: str, name: str) -> str:
    """Location of a raw table ``name`` under the source folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"
