"""Streaming totals per fixed window: micro-batches stage captures, closed windows run the batch operator.

A window closes once the watermark (largest capture time seen minus the
watermark delay) has passed its end. Each micro-batch adds its captures to a
staging table partitioned by hour, then reads the windows that it closed back
from there, each document once, and hands them to the batch operator. Every
capture is thus written and read once, and neither the captures nor the open
windows are held in memory. Captures of closed windows come too late and are
left out. Progress is stored per batch id, so a replayed micro-batch changes
nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netgauge.functions.timebins import window_start
from netgauge.operators.ingest import type_captures
from netgauge.sinks.tables import DAY_NS, Target, append, append_once, insert_by_day, read_target
from netgauge.streaming.source import DEFAULT_WATERMARK_NS, is_end_marker

HOUR_NS = 3600 * 1_000_000_000
PROGRESS = "max_ns long, done_ns long"


def window_batch_writer(
    windows: Callable[[DataFrame], DataFrame],
    columns: Sequence[str],
    keys: Sequence[str],
    width_ns: int,
    work_dir: str,
    output: Target,
    watermark_ns: int = DEFAULT_WATERMARK_NS,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stages captures and writes the windows that each micro-batch closes.

    ``windows`` totals captures per window of ``width_ns``, from ``columns``
    and ``ts_ns``. Its ``keys`` end with the start of the window, by whose UTC
    ``day`` file outputs are partitioned.
    """
    by_day = Target(output.path, output.fmt, output.options, ("day",))

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        own, earlier = (Target(f"{work_dir}/progress/batch_id={n}") for n in (batch_id, batch_id - 1))
        if read_target(spark, own) is not None:
            return
        before = read_target(spark, earlier)
        max_ns, closed_ns = before.first() if before is not None else (None, None)

        typed = type_captures(batch).where(F.col("ts_ns").isNotNull())
        if closed_ns is not None:
            typed = typed.where(F.col("ts_ns") >= closed_ns)
        # Staging a replayed batch again is harmless: closed windows are read with every document once.
        part = Target(f"{work_dir}/captures/batch={batch_id}", partition_by=("hour_ns",))
        append(typed.select("doc_id", "ts_ns", *columns, window_start("ts_ns", HOUR_NS).alias("hour_ns")), part)
        new = read_target(spark, part)
        if new is not None:
            last = F.max(F.when(~is_end_marker(), F.col("ts_ns")))
            last_ns, ended = new.agg(last, F.count_if(is_end_marker()) > 0).first()
            max_ns = max((v for v in (max_ns, last_ns) if v is not None), default=None)
        done_ns = closed_ns
        if new is not None and max_ns is not None:
            first, passed = closed_ns or 0, max_ns + width_ns if ended else max_ns - watermark_ns
            done_ns = max(passed - passed % width_ns, first)
            if done_ns > first:
                closed = read_target(spark, Target(f"{work_dir}/captures")).where(
                    (F.col("hour_ns") >= first - first % HOUR_NS) & (F.col("hour_ns") < done_ns)
                    & (F.col("ts_ns") >= first) & (F.col("ts_ns") < done_ns)
                )
                rows = windows(closed.dropDuplicates(["doc_id"]))
                if output.fmt == "parquet":
                    rows = rows.withColumn("day", window_start(keys[-1], DAY_NS))
                    append_once(rows, by_day, ["day", *keys], f"{work_dir}/begun", batch_id)
                else:
                    insert_by_day(rows, output, keys, keys[-1], unique=True)
        append(spark.createDataFrame([(max_ns, done_ns)], PROGRESS).coalesce(1), own)

    return run
