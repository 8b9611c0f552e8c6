"""Keyed document store: writes applied in batches by name, the last write winning.

Writes apply in ``batch_no`` order and, within a batch, in ``write_id`` order;
each replaces its name's whole document, NULL fields included. Names compare
exactly (case, spaces and Unicode count). Because the last write wins, applying
any set of batches at once equals applying them one by one, so a whole backlog
is one grouped ``max_by`` with map-side pre-aggregation, and hot names cost one
row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERSION = ("batch_no", "write_id")
STORE_COLUMNS = ("name", "sex", "age", "batch_no", "write_id", "writes")


def latest_writes(writes: DataFrame) -> DataFrame:
    """The winning write per name, with the number of writes to it."""
    agg = writes.groupBy("name").agg(
        F.max_by(F.struct("sex", "age", *VERSION), F.struct(*VERSION)).alias("_w"),
        F.count(F.lit(1)).alias("writes"),
    )
    return agg.select(
        "name",
        F.col("_w.sex").alias("sex"),
        F.col("_w.age").cast("int").alias("age"),
        F.col("_w.batch_no").alias("batch_no"),
        F.col("_w.write_id").alias("write_id"),
        "writes",
    )


def apply_writes(store: DataFrame | None, writes: DataFrame) -> DataFrame:
    """The store after ``writes``: one document per name with the version that wrote it and its number of writes.

    Only writes newer than the stored document, by ``(batch_no, write_id)``,
    count, so replaying batches already applied changes nothing.
    """
    if store is None:
        return latest_writes(writes).select(*STORE_COLUMNS)
    stored = store.select(*STORE_COLUMNS)
    known = stored.select("name", F.struct(*VERSION).alias("_version"), F.col("writes").alias("_writes"))
    newer = writes.join(known, "name", "left").where(F.col("_version").isNull() | (F.struct(*VERSION) > F.col("_version")))
    fresh = latest_writes(newer.drop("_version", "_writes")).join(known, "name", "left")
    fresh = fresh.withColumn("writes", F.col("writes") + F.coalesce("_writes", F.lit(0))).select(*STORE_COLUMNS)
    return stored.join(fresh.select("name"), "name", "left_anti").unionByName(fresh)


def documents_with_sex(store: DataFrame, sex: str) -> DataFrame:
    """Documents whose sex is exactly ``sex``, ordered by name in code-point order."""
    return store.where(F.col("sex") == F.lit(sex)).select("name", "sex", "age").orderBy("name")


def store_overview(store: DataFrame) -> DataFrame:
    """Content of the store: one document per name, its write count and winning write id."""
    return store.select("name", "sex", "age", "writes", F.col("write_id").alias("last_write_id"))


def keyed_write_conflicts(writes: DataFrame) -> DataFrame:
    """Names written more than once inside one batch, with the winner and whether the writes differ."""
    doc = F.struct("sex", "age")
    agg = writes.groupBy("batch_no", "name").agg(
        F.count(F.lit(1)).alias("writes"),
        F.max("write_id").alias("winner_write_id"),
        F.min(doc).alias("_lo"),
        F.max(doc).alias("_hi"),
    )
    return agg.where(F.col("writes") >= 2).select(
        "batch_no", "name", "writes", "winner_write_id", (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("differs")
    )
