"""Grouped capture aggregates: counts, byte totals, first and last sighting.

Each is one ``groupBy().agg()`` with a map-side pre-aggregation; an empty group
gives no row, which doubles as the "no data" guard of a metric.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def capture_count(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Captures per group."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("captures"))


def byte_total(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum of non-NULL ``length`` per group (0 when every length is NULL)."""
    return df.groupBy(*by).agg(F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("total_bytes"))


def first_last_seen(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Earliest and latest capture time per group, over captures with a usable time."""
    return df.where(F.col("ts_ns").isNotNull()).groupBy(*by).agg(
        F.min("ts_ns").alias("first_ns"), F.max("ts_ns").alias("last_ns")
    )
