"""Streaming packet loss: micro-batches stage captures, settled windows run the batch operator.

A window's loss depends on the delay of the first probe packet measured in it
and on received captures as much later. It is settled once the watermark
(largest capture time seen minus the watermark delay) has passed the window,
its shifted receive range, and the end of every probe packet that may still
change its delay. Each micro-batch adds its probe and data captures to a
staging table partitioned by hour and computes the newly settled windows from
it with the batch operator, so the stream's rows equal the batch result. The
slice it reads starts at the earliest packet that is still of use, however long
that packet's captures follow each other. Progress is stored per batch id and
windows are inserted only if absent, so a replayed micro-batch changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netgauge.functions.timebins import window_start
from netgauge.operators.delay import flow_packet_spans
from netgauge.operators.ingest import type_captures
from netgauge.operators.joins import broadcast_if_small
from netgauge.operators.loss import packet_loss_windows
from netgauge.schema import DATA_STACK, DEFAULT_PACKET_GAP_NS, LOSS_WINDOW_NS, PROBE_STACK
from netgauge.session import materialize
from netgauge.sinks.tables import Target, append, insert_by_day, read_target
from netgauge.streaming.source import DEFAULT_WATERMARK_NS, is_end_marker

HOUR_NS = 3600 * 1_000_000_000
LOSS_KEY = ("ip_src", "ip_dst", "start_ns")
STAGED = ("doc_id", "ts_ns", "protocols", "eth_src", "eth_dst", "ip_src", "ip_dst", "ip_id", "tcp_seq")
PROGRESS = "max_ns long, done_ns long, low_ns long"


def loss_batch_writer(
    flows: DataFrame,
    staging: Target,
    progress: Target,
    losses: Target,
    alert_filter=None,
    watermark_ns: int = DEFAULT_WATERMARK_NS,
    width_ns: int = LOSS_WINDOW_NS,
):
    """A ``foreachBatch`` function that stages captures and writes every newly settled loss window."""

    watched = broadcast_if_small(flows.select("ip_src", "ip_dst"))

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # A trigger reads the one record of the trigger before it, however many there are.
        own, earlier = (Target(os.path.join(progress.path, f"batch_id={n}")) for n in (batch_id, batch_id - 1))
        before = read_target(spark, earlier)
        if read_target(spark, own) is not None:
            return
        used = F.col("protocols").isin(PROBE_STACK, DATA_STACK) | is_end_marker()
        typed = type_captures(batch).where(F.col("ts_ns").isNotNull() & used)
        # Staging a replayed batch again is harmless: the slice below holds every document once.
        part = Target(os.path.join(staging.path, f"batch={batch_id}"), staging.fmt, staging.options, staging.partition_by)
        append(typed.select(*STAGED, window_start("ts_ns", HOUR_NS).alias("hour_ns")), part)
        new, batch_max, ended = read_target(spark, part), None, False
        if new is not None:
            last = F.max(F.when(~is_end_marker(), F.col("ts_ns")))
            batch_max, ended = new.agg(last, F.count_if(is_end_marker()) > 0).first()
        prev_max = prev_done = low_ns = None
        if before is not None:
            prev_max, prev_done, low_ns = before.first()
        known = [v for v in (prev_max, batch_max) if v is not None]
        if not known:
            append(spark.createDataFrame([(None, None, None)], PROGRESS), own)
            return
        max_ns = max(known)
        slice_ = read_target(spark, staging).where(~is_end_marker())
        if low_ns is not None:
            slice_ = slice_.where((F.col("ts_ns") >= low_ns) & (F.col("hour_ns") >= low_ns - low_ns % HOUR_NS))
        # Only captures of catalogued flows count, and copies share theirs.
        slice_ = slice_.join(watched, ["ip_src", "ip_dst"], "left_semi").dropDuplicates(["doc_id"]).drop("doc_id").persist()
        packets = materialize(flow_packet_spans(slice_, flows))
        delays = packets.where("sent_ns is not null").withColumn("delay_ns", F.col("received_ns") - F.col("sent_ns"))
        windows = materialize(packet_loss_windows(slice_, flows, delays, width_ns))
        slice_.unpersist()
        if ended:
            done_ns = max_ns - max_ns % width_ns + width_ns
        else:
            closed_ns = max_ns - watermark_ns
            # The earliest window that a packet still open, or a receive range not yet passed, can change.
            open_packet = packets.where(F.col("last_ns") >= closed_ns - DEFAULT_PACKET_GAP_NS)
            open_window = windows.where(F.col("start_ns") + F.greatest("shift_ns", F.lit(0)) + 2 * width_ns > closed_ns)
            limits = [
                closed_ns - 2 * width_ns,
                open_packet.agg(F.min("first_ns")).first()[0],
                open_window.agg(F.min("start_ns")).first()[0],
            ]
            done_ns = min(v for v in limits if v is not None)
            done_ns -= done_ns % width_ns
        if prev_done is not None:
            done_ns = max(done_ns, prev_done)
        settled = windows.where(F.col("start_ns") < done_ns)
        if prev_done is not None:
            settled = settled.where(F.col("start_ns") >= prev_done)
        if alert_filter is not None:
            settled = alert_filter(settled)
        insert_by_day(settled, losses, list(LOSS_KEY), "start_ns", unique=True)
        # Packets that reach into unsettled windows are read again from their first capture on.
        first = packets.where(F.greatest("last_ns", "sent_ns") >= done_ns).agg(F.min("first_ns")).first()[0]
        low_ns = min(v for v in (first, done_ns) if v is not None) - 2 * width_ns
        append(spark.createDataFrame([(max_ns, done_ns, low_ns)], PROGRESS).coalesce(1), own)

    return run
