"""A keyed document store kept as numbered Parquet snapshots.

Each upsert writes a complete new snapshot ``<root>/snapshot=<n+1>`` from the
latest one and the new writes, so the snapshot being read is never
overwritten and a failed write leaves the previous snapshot intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netgauge.operators.keyed import STORE_COLUMNS, apply_writes
from netgauge.sinks.tables import Target, read_target


def latest_snapshot(spark: SparkSession, root: str) -> tuple[int, DataFrame | None]:
    """The newest snapshot number (0 when none) and its documents."""
    snaps = read_target(spark, Target(root))
    if snaps is None:
        return 0, None
    number = snaps.agg(F.max("snapshot")).first()[0] or 0
    return number, snaps.where(F.col("snapshot") == number).select(*STORE_COLUMNS)


def upsert_documents(spark: SparkSession, writes: DataFrame, root: str) -> int:
    """Apply keyed writes to the store, creating it if absent; returns the new snapshot number.

    Replaying writes already applied yields a snapshot with the same content.
    """
    number, current = latest_snapshot(spark, root)
    apply_writes(current, writes).write.parquet(f"{root}/snapshot={number + 1}")
    return number + 1
