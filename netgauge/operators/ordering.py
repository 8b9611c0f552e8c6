"""Skew-safe ordered operations: gap sessions and running row numbers.

A plain ``Window.partitionBy(key).orderBy(t)`` sorts all rows of a key in one
task, so one hot key (a reused packet key, a flow with a tenth of the traffic)
ends up on one executor. These operators split each key into time buckets.
Gap sessions need no row-level sort at all: a bucket no wider than the gap
cannot contain a break, so one pre-aggregated row per ``(key, bucket)`` is
chained per key. Running numbers sort rows per ``(key, bucket)`` and carry
counts across buckets through one summary row per bucket. Task size is then
bounded by the bucket, not by the key's share of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netgauge.functions.timebins import floor_div


def null_safe_key(cols: Sequence[str]) -> Column:
    """One struct column over ``cols``; struct equality treats NULL fields as equal."""
    return F.struct(*[F.col(c) for c in cols])


def chain_buckets(buckets: DataFrame, key_col: str, bucket_col: str, gap_ns: int, out_col: str) -> DataFrame:
    """Label per-bucket summaries with the start of their gap-separated run.

    ``buckets`` has one row per ``(key_col, bucket_col)`` with ``_bmin`` and
    ``_bmax``, the first and last time in the bucket. With buckets no wider than
    the gap no run breaks inside a bucket, so a run breaks before a bucket
    exactly when its first time is more than ``gap_ns`` after the previous
    bucket's last time. The window orders one row per non-empty bucket.
    """
    w = Window.partitionBy(key_col).orderBy(bucket_col)
    prev = F.lag("_bmax").over(w)
    starts = buckets.withColumn(
        "_cb_start", F.when(prev.isNull() | (F.col("_bmin") - prev > F.lit(gap_ns)), F.col("_bmin"))
    )
    return starts.withColumn(
        out_col, F.last("_cb_start", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).drop("_cb_start")


def gap_bucket(ts_col: str, gap_ns: int) -> Column:
    """Epoch-aligned bucket of width ``gap_ns``: no gap-separated run breaks inside one."""
    return floor_div(F.col(ts_col), gap_ns)


def gap_sessions(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    gap_ns: int,
    out_col: str = "session_start_ns",
) -> DataFrame:
    """Label each row with the start time of its gap-separated run within ``keys``.

    Rows of one key, ordered by ``ts_col``, start a new run wherever the time
    since the previous row exceeds ``gap_ns``. NULL key values match each other.
    The result is the input plus ``out_col``, the smallest ``ts_col`` of the run,
    which with the key identifies the run. Rows with NULL ``ts_col`` must be
    filtered out beforehand.

    Rows are never sorted per key: they are pre-aggregated to one row per
    ``(key, bucket)``, the buckets are chained per key, and the labels are
    joined back on ``(key, bucket)``. A key holding most of the data costs one
    summary row per bucket, not one task holding all its rows.
    """
    d = df.withColumn("_gs_key", null_safe_key(keys) if keys else F.lit(0)).withColumn(
        "_gs_b", gap_bucket(ts_col, gap_ns)
    )
    buckets = d.groupBy("_gs_key", "_gs_b").agg(F.min(ts_col).alias("_bmin"), F.max(ts_col).alias("_bmax"))
    labels = chain_buckets(buckets, "_gs_key", "_gs_b", gap_ns, out_col).select("_gs_key", "_gs_b", out_col)
    return d.join(labels, ["_gs_key", "_gs_b"]).drop("_gs_key", "_gs_b")


def bucket_key(keys: Sequence[str]) -> Column:
    """The grouping key of ``chain_buckets``: a NULL-safe struct of ``keys`` (a constant when there are none)."""
    return null_safe_key(keys) if keys else F.lit(0)


def running_number(
    df: DataFrame,
    part: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    carry: Sequence[str] = (),
    seq_col: str = "seq",
) -> DataFrame:
    """``row_number()`` within ``part`` by ``order``, plus the previous row's ``carry`` columns.

    Equals ``row_number().over(Window.partitionBy(part).orderBy(order))`` and
    ``lag(c)`` over the same window, but ``bucket`` (a column that never
    decreases along ``order``, e.g. the minute of a time) splits the sort into
    bounded pieces; per-bucket counts give each bucket's offset. ``order`` must
    be a total order within ``part``. Adds ``seq_col`` and ``prev_<c>`` columns.
    """
    order_cols = [F.col(c) for c in order]
    d = df.withColumn("_rn_b", bucket).withColumn("_rn_key", null_safe_key(part))

    # Per-bucket counts and last values come from the input itself (a map-side
    # pre-aggregated groupBy), not from the sorted rows.
    aggs = [F.count(F.lit(1)).alias("_rn_n")]
    aggs += [F.max_by(c, F.struct(*order_cols)).alias(f"_rn_last_{c}") for c in carry]
    summary = d.groupBy("_rn_key", "_rn_b").agg(*aggs)
    ws = Window.partitionBy("_rn_key").orderBy("_rn_b")
    summary = summary.withColumn(
        "_rn_off", F.coalesce(F.sum("_rn_n").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    for c in carry:
        summary = summary.withColumn(f"_rn_pprev_{c}", F.lag(f"_rn_last_{c}").over(ws))
    summary = summary.select("_rn_key", "_rn_b", "_rn_off", *[f"_rn_pprev_{c}" for c in carry])

    w = Window.partitionBy("_rn_key", "_rn_b").orderBy(*order_cols)
    d = d.withColumn("_rn_local", F.row_number().over(w))
    for c in carry:
        d = d.withColumn(f"_rn_lprev_{c}", F.lag(c).over(w))

    out = d.join(summary, ["_rn_key", "_rn_b"])
    out = out.withColumn(seq_col, (F.col("_rn_off") + F.col("_rn_local")).cast("bigint"))
    for c in carry:
        out = out.withColumn(
            f"prev_{c}",
            F.when(F.col("_rn_local") == 1, F.col(f"_rn_pprev_{c}")).otherwise(F.col(f"_rn_lprev_{c}")),
        )
    drop = ["_rn_b", "_rn_key", "_rn_local", "_rn_off"]
    drop += [f"_rn_lprev_{c}" for c in carry] + [f"_rn_pprev_{c}" for c in carry]
    return out.drop(*drop)


def join_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``cols`` where NULL matches NULL, keeping one copy of the join columns."""
    r = right.withColumn("_nsk", null_safe_key(cols)).drop(*cols)
    return left.withColumn("_nsk", null_safe_key(cols)).join(r, "_nsk", how).drop("_nsk")
