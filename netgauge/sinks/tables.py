"""Table sinks: append, insert-if-absent and keyed snapshots, on Parquet or JDBC.

Metric tables are insert-only. ``insert_if_absent`` makes a write replayable:
the batch is de-duplicated on its key and anti-joined (NULL-safe) against the
keys already stored, so writing the same result twice adds nothing. The sinks
assume one writer per table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netgauge.operators.ordering import null_safe_key


@dataclass(frozen=True)
class Target:
    """Where a result table lives: a Parquet folder, or a JDBC table (``fmt="jdbc"`` plus ``url``/``dbtable`` options)."""

    path: str | None = None
    fmt: str = "parquet"
    options: dict = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()


def read_target(spark: SparkSession, target: Target) -> DataFrame | None:
    """The stored table, or None when it does not exist yet."""
    try:
        reader = spark.read.format(target.fmt).options(**target.options)
        df = reader.load(target.path) if target.path is not None else reader.load()
        df.schema  # resolves the relation, so a missing table fails here
        return df
    except AnalysisException as err:
        # The last: a partitioned table that has only received empty writes so far.
        if err.getCondition() in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    except Exception as err:  # JDBC drivers report a missing table as a driver error
        if target.fmt == "jdbc" and ("does not exist" in str(err).lower() or "not found" in str(err).lower()):
            return None
        raise


def append(df: DataFrame, target: Target) -> None:
    """Append rows to the target, creating it if absent."""
    writer = df.write.mode("append").format(target.fmt).options(**target.options)
    if target.partition_by:
        writer = writer.partitionBy(*target.partition_by)
    if target.path is not None:
        writer.save(target.path)
    else:
        writer.save()


def absent_rows(df: DataFrame, stored: DataFrame | None, keys: Sequence[str], unique: bool = False) -> DataFrame:
    """Rows of ``df`` whose key is not stored yet, one per key (NULL key parts match each other).

    ``unique`` says that no key is twice in ``df``, which saves a shuffle.
    """
    batch = df if unique else df.dropDuplicates(list(keys))
    if stored is None:
        return batch
    have = stored.select(null_safe_key(keys).alias("_key"))
    return batch.withColumn("_key", null_safe_key(keys)).join(have, "_key", "left_anti").drop("_key")


def insert_if_absent(df: DataFrame, target: Target, keys: Sequence[str], unique: bool = False) -> None:
    """Insert rows whose key is not yet in the target; the first write of a key wins.

    When the target is partitioned and a partition column is part of the key,
    only the partitions the batch touches are read back: their values (a
    handful per batch) become a partition filter on the stored table.
    """
    stored = read_target(df.sparkSession, target)
    if stored is not None:
        for col in target.partition_by:
            if col in keys:
                touched = [r[0] for r in df.select(col).distinct().collect()]
                stored = stored.where(F.col(col).isin(touched))
    append(absent_rows(df, stored, keys, unique), target)


def append_once(df: DataFrame, target: Target, keys: Sequence[str], begun: str, batch_id: int) -> None:
    """Append a micro-batch's rows, and only what is missing of them where an earlier attempt may have begun to.

    A small marker in the folder ``begun`` tells the attempts apart, so stored
    keys are read back after an interruption alone.
    """
    marker = Target(f"{begun}/{batch_id}")
    if read_target(df.sparkSession, marker) is None:
        append(df.sparkSession.range(1).coalesce(1), marker)
        append(df, target)
    else:
        insert_if_absent(df, target, keys)


def with_created_at(df: DataFrame, created_at: str) -> DataFrame:
    """Add the ``create_at`` text of the stored layout (``yyyy-MM-dd HH:mm:ss``), from a given clock."""
    return df.withColumn("create_at", F.lit(created_at))


DAY_NS = 86_400 * 1_000_000_000


def insert_by_day(df: DataFrame, target: Target, keys: Sequence[str], time_col: str, unique: bool = False) -> None:
    """``insert_if_absent`` for metric tables keyed by a nanosecond time.

    On file targets the rows carry the UTC ``day`` of ``time_col`` and the
    table is partitioned by it, so checking which keys are stored reads only
    the days the new rows fall on, however long the table's history.
    """
    if target.fmt == "jdbc":
        insert_if_absent(df, target, keys, unique)
        return
    day = F.col(time_col) - F.pmod(F.col(time_col), F.lit(DAY_NS))
    by_day = Target(target.path, target.fmt, target.options, ("day",))
    insert_if_absent(df.withColumn("day", day), by_day, ["day", *keys], unique)
