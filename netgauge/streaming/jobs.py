"""Starting the streaming metrics, and running a bounded input to its end.

Each ``start_*`` function returns a running ``StreamingQuery`` that adds its
final rows to a table once, whatever is replayed, and checkpoints to
``checkpoint``. Default triggers are the metrics' refresh periods.
``max_files_per_trigger`` bounds each micro-batch, so a backfill over a large
input (``availableNow`` honours it) runs in pieces of a known size.
``run_to_end`` drains a finite input: it processes everything available,
signals end of input so every window and packet closes, and stops.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from netgauge.functions.timebins import window_start
from netgauge.operators.ingest import quarantined_captures, storable_captures, type_captures
from netgauge.operators.jitter import jitter_cursors
from netgauge.operators.selection import first_n
from netgauge.operators.throughput import (
    LINK_KEY,
    MINUTE_NS,
    capture_rate_windows,
    link_throughput_windows,
    port_throughput_windows,
)
from netgauge.schema import THROUGHPUT_WINDOW_NS
from netgauge.sinks.tables import DAY_NS, Target, append, insert_by_day, insert_if_absent, read_target
from netgauge.sources.captures import stream_source_path
from netgauge.streaming import metrics
from netgauge.streaming.health import health_writer
from netgauge.streaming.jitter import delay_to_jitter_writer, jitter_writer
from netgauge.streaming.loss import loss_batch_writer
from netgauge.streaming.source import (
    DEFAULT_WATERMARK_NS,
    is_end_marker,
    raw_capture_stream,
    signal_end_of_input,
    timed_captures,
)
from netgauge.streaming.windows import window_batch_writer

Trigger = dict


def _run(writer: DataStreamWriter, spark: SparkSession, checkpoint: str, trigger: Trigger) -> StreamingQuery:
    """Start the query; its state partitions are fixed now, for the life of the checkpoint.

    The count is the cluster's default parallelism (every core holds a slice of
    the state) unless ``spark.netgauge.statePartitions`` says
    otherwise. The query runs in its own copy of the session settings, so the
    session's shuffle setting is restored right after the start.
    """
    wanted = spark.conf.get("spark.netgauge.statePartitions", None) or str(
        spark.sparkContext.defaultParallelism
    )
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", wanted)
    try:
        return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def _start(
    df: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, trigger: Trigger, mode: str = "append"
) -> StreamingQuery:
    """Start a query that hands each micro-batch to ``write``.

    Spark gives a stream few shuffle partitions, fixed for its state, and no
    adaptive execution. ``write`` runs batch jobs of any size, so it gets the
    session's own settings.
    """
    names = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")
    wanted = {name: df.sparkSession.conf.get(name) for name in names}

    def run(batch: DataFrame, batch_id: int) -> None:
        conf = batch.sparkSession.conf
        before = {name: conf.get(name) for name in names}
        try:
            for name, value in wanted.items():
                conf.set(name, value)
            write(batch, batch_id)
        finally:
            for name, value in before.items():
                conf.set(name, value)

    return _run(df.writeStream.outputMode(mode).foreachBatch(run), df.sparkSession, checkpoint, trigger)


def _start_keyed(df: DataFrame, target: Target, keys: list[str], time_col: str, checkpoint: str, trigger: Trigger) -> StreamingQuery:
    """Start a query whose final rows, each key once, are added to ``target``.

    Files are written by Spark's own file sink, partitioned by the UTC ``day``
    of ``time_col``: it logs which files belong to which micro-batch, so a
    replayed one adds nothing and stored rows are never read back. The folder
    belongs to this query alone. Other targets are checked for their keys.
    """
    if target.fmt != "parquet":
        return _start(df, lambda batch, _: insert_by_day(batch, target, keys, time_col), checkpoint, trigger)
    writer = df.withColumn("day", window_start(time_col, DAY_NS)).writeStream.partitionBy("day").options(**target.options)
    return _run(writer.format("parquet").option("path", target.path), df.sparkSession, checkpoint, trigger)


def per_batch_writer(target: Target, keys: list[str], shape=None) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer storing each trigger's full result, a few rows, with its batch id.

    On files a trigger looks only for its own result, however many came before.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = shape(batch) if shape else batch
        if target.fmt == "parquet":
            own = Target(os.path.join(target.path, f"batch_id={batch_id}"), options=target.options)
            if read_target(batch.sparkSession, own) is None:
                append(rows.coalesce(1), own)
        else:
            insert_if_absent(rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")), target, ["batch_id", *keys])

    return write


def start_capture_ingest(
    spark: SparkSession, source: str, canonical: Target, quarantine: Target, checkpoint: str,
    trigger: Trigger | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the canonical capture table current: type, de-duplicate by ``doc_id``, quarantine unusable times."""
    raw = raw_capture_stream(spark, source, max_files_per_trigger=max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where(~is_end_marker())
        insert_if_absent(storable_captures(batch), canonical, ["capture_date", "doc_id"])
        insert_if_absent(quarantined_captures(batch), quarantine, ["doc_id"], unique=True)

    return _start(raw, write, checkpoint, trigger or {"processingTime": "1 second"})


def start_probe_delay(
    spark: SparkSession, source: str, flows: DataFrame, output: Target, checkpoint: str,
    trigger: Trigger | None = None, control_dir: str | None = None, watermark_ns: int = DEFAULT_WATERMARK_NS,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Per-packet probe delay, inserted once per packet into the delay table (every 1 s)."""
    timed = timed_captures(raw_capture_stream(spark, source, control_dir, max_files_per_trigger), watermark_ns)
    out = metrics.probe_delay_stream(timed, flows)
    keys = ["ip_src", "ip_dst", "ip_id", "tcp_seq", "sent_ns"]
    return _start_keyed(out, output, keys, "sent_ns", checkpoint, trigger or {"processingTime": "1 second"})


def start_hop_count(
    spark: SparkSession, source: str, output: Target, checkpoint: str,
    trigger: Trigger | None = None, control_dir: str | None = None, watermark_ns: int = DEFAULT_WATERMARK_NS,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Per-packet hop count, appended once per packet (every 2 s)."""
    timed = timed_captures(raw_capture_stream(spark, source, control_dir, max_files_per_trigger), watermark_ns)
    out = metrics.hop_count_stream(timed)
    keys = ["ip_src", "ip_dst", "ip_id", "tcp_seq", "first_ns"]
    return _start_keyed(out, output, keys, "first_ns", checkpoint, trigger or {"processingTime": "2 seconds"})


def start_port_throughput(
    spark: SparkSession, source: str, output: Target, checkpoint: str,
    trigger: Trigger | None = None, control_dir: str | None = None, watermark_ns: int = DEFAULT_WATERMARK_NS,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """500 ms port throughput, each window once (every 3 s)."""
    raw = raw_capture_stream(spark, source, control_dir, max_files_per_trigger)
    write = window_batch_writer(
        port_throughput_windows, ["eth_src", "length"], ["eth_src", "start_ns"], THROUGHPUT_WINDOW_NS,
        checkpoint.rstrip("/") + "-windows", output, watermark_ns,
    )
    return _start(raw, write, checkpoint, trigger or {"processingTime": "3 seconds"})


def start_link_throughput(
    spark: SparkSession, source: str, output: Target, checkpoint: str,
    trigger: Trigger | None = None, control_dir: str | None = None, watermark_ns: int = DEFAULT_WATERMARK_NS,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """500 ms link throughput, each window once (every 3 s)."""
    raw = raw_capture_stream(spark, source, control_dir, max_files_per_trigger)
    write = window_batch_writer(
        link_throughput_windows, [*LINK_KEY, "length"], [*LINK_KEY, "start_ns"], THROUGHPUT_WINDOW_NS,
        checkpoint.rstrip("/") + "-windows", output, watermark_ns,
    )
    return _start(raw, write, checkpoint, trigger or {"processingTime": "3 seconds"})


def start_capture_rate(
    spark: SparkSession, source: str, output: Target, checkpoint: str,
    trigger: Trigger | None = None, control_dir: str | None = None, watermark_ns: int = DEFAULT_WATERMARK_NS,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Captures and bytes per minute and protocol stack, each minute once it is final."""
    raw = raw_capture_stream(spark, source, control_dir, max_files_per_trigger)
    write = window_batch_writer(
        capture_rate_windows, ["protocols", "length"], ["protocols", "minute_start_ns"], MINUTE_NS,
        checkpoint.rstrip("/") + "-windows", output, watermark_ns,
    )
    return _start(raw, write, checkpoint, trigger or {"processingTime": "10 seconds"})


def start_route_convergence(
    spark: SparkSession, source: str, output: Target, checkpoint: str, trigger: Trigger | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running convergence figure, appended with its batch id at every trigger that has one (every 2 s)."""
    running = metrics.convergence_stream(
        type_captures(raw_capture_stream(spark, source, max_files_per_trigger=max_files_per_trigger))
    )

    def shape(batch: DataFrame) -> DataFrame:
        done = batch.where(F.col("start_ns").isNotNull() & F.col("end_ns").isNotNull())
        return done.select("start_ns", "end_ns", (F.col("end_ns") - F.col("start_ns")).alias("convergence_ns"))

    return _start(running, per_batch_writer(output, [], shape), checkpoint, trigger or {"processingTime": "2 seconds"}, "complete")


def start_top_talkers(
    spark: SparkSession, source: str, output: Target, checkpoint: str, n: int = 10,
    trigger: Trigger | None = None, watermark_ns: int = DEFAULT_WATERMARK_NS, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running top-``n`` ranking of MACs by bytes sent, stored with its batch id at every trigger."""
    raw = raw_capture_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    totals = metrics.port_totals_stream(timed_captures(raw, watermark_ns))

    def shape(batch: DataFrame) -> DataFrame:
        ranked = first_n(batch.withColumn("_neg", -F.col("total_bytes")), n, ["_neg", "eth_src"])
        return ranked.select("rank", "eth_src", "total_bytes", "captures")

    return _start(totals, per_batch_writer(output, ["rank"], shape), checkpoint, trigger or {"processingTime": "5 seconds"}, "complete")


def start_stored_jitter(
    spark: SparkSession, delays_source: str, stored_jitter: DataFrame, output: Target, checkpoint: str,
    trigger: Trigger | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Jitter over the stored delay series as it grows, from each flow's stored cursor (every 2 s).

    The starting cursors are resolved once, at the first start, and kept beside
    the checkpoint; a restart reuses them, so it neither re-emits nor skips a pair.
    """
    static = spark.read.parquet(delays_source)
    cursor_target = Target(checkpoint.rstrip("/") + "-cursors")
    cursors = read_target(spark, cursor_target)
    if cursors is None:
        append(jitter_cursors(static, stored_jitter), cursor_target)
        cursors = read_target(spark, cursor_target)
    reader = spark.readStream.schema(static.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    delays = reader.parquet(stream_source_path(delays_source))
    state = checkpoint.rstrip("/") + "-state"
    return _start(delays, jitter_writer(cursors, state, output), checkpoint, trigger or {"processingTime": "2 seconds"})


def start_delay_to_jitter(
    spark: SparkSession, source: str, flows: DataFrame, delays: Target, jitter: Target, work_dir: str, checkpoint: str, clock: dt.datetime,
    trigger: Trigger | None = None, control_dir: str | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Captures become rows of the stored delay series, and the growing series becomes stored jitter (every 2 s).

    Each flow's series continues from the cursor that ``jitter`` held at the first start.
    """
    cursor_target = Target(os.path.join(work_dir, "cursors"))
    if read_target(spark, cursor_target) is None:
        append(jitter_cursors(read_target(spark, delays), read_target(spark, jitter)), cursor_target)
    write = delay_to_jitter_writer(flows, delays, jitter, read_target(spark, cursor_target), os.path.join(work_dir, "state"), clock)
    raw = raw_capture_stream(spark, source, control_dir, max_files_per_trigger)
    return _start(raw, write, checkpoint, trigger or {"processingTime": "2 seconds"})


def start_packet_loss(
    spark: SparkSession, source: str, flows: DataFrame, work_dir: str, output: Target, checkpoint: str,
    trigger: Trigger | None = None, control_dir: str | None = None, alert_filter=None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """One-second shifted loss per flow, each window inserted once it is settled (every 1 s)."""
    raw = raw_capture_stream(spark, source, control_dir, max_files_per_trigger)
    writer = loss_batch_writer(
        flows,
        Target(os.path.join(work_dir, "staging"), partition_by=("hour_ns",)),
        Target(os.path.join(work_dir, "progress")),
        output,
        alert_filter,
    )
    return _start(raw, writer, checkpoint, trigger or {"processingTime": "1 second"})


def start_flow_health(
    spark: SparkSession, source: str, flows: DataFrame, health_dir: str, checkpoint: str, trigger: Trigger | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """One current health line per catalogued flow over all captures so far, late ones included (every minute)."""
    raw = raw_capture_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    return _start(raw, health_writer(flows, health_dir), checkpoint, trigger or {"processingTime": "1 minute"})


def run_to_end(start: Callable[[dict, str | None], StreamingQuery], control_dir: str | None) -> None:
    """Drain a finite input: process all of it, signal end of input, process again, stop.

    ``start(trigger, control_dir)`` starts the query; both runs share its checkpoint,
    so the second resumes where the first stopped.
    """
    query = start({"availableNow": True}, control_dir)
    query.awaitTermination()
    if control_dir is not None:
        signal_end_of_input(SparkSession.getActiveSession(), control_dir)
        query = start({"availableNow": True}, control_dir)
        query.awaitTermination()
