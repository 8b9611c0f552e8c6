"""Session construction and the shared work folder used for checkpoints and stores."""

from __future__ import annotations

import os
import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpointed intermediates are deleted once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (open packets and windows within the watermark, seen doc_ids) lives in RocksDB,
    # off the JVM heap, so a long watermark over a large feed does not exhaust executor memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "netgauge", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the metrics rely on (UTC, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``).

    On a cluster this must name a folder every executor can reach. Only a
    local-mode session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return local_path(current)
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        root = tempfile.mkdtemp(prefix="netgauge-")
    sc.setCheckpointDir(root)
    return local_path(sc.getCheckpointDir())


def local_path(path: str) -> str:
    """A ``file:`` URI as a plain path; other paths (``hdfs://``, ``s3a://``, plain) unchanged."""
    if path.startswith("file:"):
        return urlparse(path).path
    return path


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    path = os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def materialize(df):
    """Write ``df`` once as Parquet to the shared work folder and read it back from there.

    Used where one intermediate result feeds several branches of a job: the
    branches read only their columns of the stored rows instead of recomputing
    them, and a lost executor costs a re-read, not a recomputation.
    """
    path = os.path.join(new_work_dir(df.sparkSession, "materialized"), "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
