"""Jitter over a delay series as it grows, pairing each flow's delays across micro-batches.

The state is one row per flow: its last delay and that delay's number. New rows
are numbered on from there in bounded pieces, so a flow with most of the rows is
spread over many tasks. Numbers are even where a pair is complete.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netgauge.functions.timebins import floor_div, window_start
from netgauge.operators.delay import packet_spans
from netgauge.operators.ingest import type_captures
from netgauge.operators.jitter import FLOW, ID_BUCKET
from netgauge.operators.joins import attach_flows
from netgauge.operators.ordering import running_number
from netgauge.plans.storing import numbered_after, store_new_delays
from netgauge.schema import DEFAULT_PACKET_GAP_NS, NS_PER_SECOND, PACKET_KEY, PROBE_STACK
from netgauge.session import materialize
from netgauge.sinks.hourly import HourlyTables
from netgauge.sinks.render import created_at
from netgauge.sinks.tables import Target, append_once, read_target
from netgauge.streaming.source import DEFAULT_WATERMARK_NS, is_end_marker

LAST_DELAYS = "ip_src string, ip_dst string, id long, delay_ns long, seq long"
HOUR_NS = 3600 * NS_PER_SECOND


def pending_delays(series: DataFrame, cursors: DataFrame) -> DataFrame:
    """Rows of a stored delay series past each flow's cursor (flows without one start at their first row)."""
    rows = series.select(
        F.col("id").cast("bigint").alias("id"), F.col("star_port").alias("ip_src"), F.col("end_port").alias("ip_dst"),
        F.col("delay").cast("bigint").alias("delay_ns"),
    )
    return rows.join(cursors, FLOW, "left").where(F.col("id") > F.coalesce("cursor", F.lit(0))).drop("cursor")


def numbered_on(rows: DataFrame, last: DataFrame) -> DataFrame:
    """``rows`` (flow, id, delay_ns) numbered per flow after those in ``last``, with the delay before each."""
    numbered = running_number(rows, FLOW, ["id"], floor_div("id", ID_BUCKET), ["delay_ns"])
    known = last.select(*FLOW, F.col("seq").alias("done"), F.col("delay_ns").alias("held"))
    joined = numbered.join(known, FLOW, "left")
    before = F.when(F.col("seq") == 1, F.col("held")).otherwise(F.col("prev_delay_ns"))
    return joined.select(
        *FLOW, "id", "delay_ns", (F.col("seq") + F.coalesce("done", F.lit(0))).alias("seq"), before.alias("prev_delay_ns")
    )


def paired(numbered: DataFrame) -> DataFrame:
    """The jitter of each complete pair whose later delay is above 0."""
    pairs = numbered.where((F.col("seq") % 2 == 0) & (F.col("delay_ns") > 0))
    return pairs.select(*FLOW, F.col("id").alias("handle_id"), (F.col("delay_ns") - F.col("prev_delay_ns")).alias("jitter_ns"))


def last_delays(numbered: DataFrame, last: DataFrame) -> DataFrame:
    """Each flow's last numbered delay, for the next micro-batch."""
    latest = F.max_by(F.struct("id", "delay_ns", "seq"), "seq").alias("last")
    return last.unionByName(numbered.drop("prev_delay_ns")).groupBy(*FLOW).agg(latest).select(*FLOW, "last.*")


def _state(tables: HourlyTables, batch_id: int) -> DataFrame:
    if batch_id == 0:
        return tables.spark.createDataFrame([], LAST_DELAYS)
    stored = tables.result(batch_id - 1)
    if stored is None:
        raise RuntimeError(f"{tables.root} has no record of the trigger before {batch_id}")
    return stored


def jitter_writer(cursors: DataFrame, state_dir: str, output: Target):
    """A ``foreachBatch`` function that adds the jitter of newly stored delays to ``output``, each pair once."""

    def run(batch: DataFrame, batch_id: int) -> None:
        tables = HourlyTables(batch.sparkSession, state_dir)
        if tables.record(batch_id) is not None:
            return
        last = _state(tables, batch_id)
        numbered = numbered_on(pending_delays(batch, cursors), last).persist()
        try:
            append_once(paired(numbered), output, ["handle_id"], os.path.join(state_dir, "begun"), batch_id)
            tables.finish(batch_id, {}, last_delays(numbered, last))
        finally:
            numbered.unpersist()

    return run


def settled_delays(
    tables: HourlyTables, batch: DataFrame, flows: DataFrame, since: dict[str, int | None], watermark_ns: int, gap_ns: int
) -> tuple[DataFrame, dict[str, int | None]]:
    """Delays of probe packets that no later capture can change any more, in send order from one trigger to the next.

    ``since`` holds where the last trigger stopped (``done_ns``), the latest
    capture (``max_ns``) and the first capture still of use (``low_ns``). Packets
    sent before the earliest open one are settled. A packet is open while the
    watermark has not passed its last capture by more than the packet gap.
    """
    spark, folder = batch.sparkSession, os.path.join(tables.root, "captures")
    typed = type_captures(batch).where(F.col("ts_ns").isNotNull())
    probes = attach_flows(typed.where((F.col("protocols") == PROBE_STACK) & ~is_end_marker()), flows)
    rows = probes.select(*PACKET_KEY, "ts_ns", "is_sent", "is_received", window_start("ts_ns", HOUR_NS).alias("hour_ns"))
    rows.write.mode("append").partitionBy("hour_ns").parquet(folder)
    latest, ended = typed.agg(F.max(F.when(~is_end_marker(), F.col("ts_ns"))), F.coalesce(F.bool_or(is_end_marker()), F.lit(False))).first()
    max_ns = max((v for v in (latest, since["max_ns"]) if v is not None), default=0)

    low = since["low_ns"] or 0
    captures = spark.read.schema(rows.schema).parquet(folder).where((F.col("hour_ns") >= low - low % HOUR_NS) & (F.col("ts_ns") >= low))
    # Repeated documents do not change a packet's first and last times.
    packets = packet_spans(captures, gap_ns).persist()
    closed_ns = max_ns - watermark_ns
    first_open = packets.where(F.col("last_ns") >= closed_ns - gap_ns).agg(F.min("first_ns")).first()[0]
    done = max_ns + 1 if ended else min(v for v in (closed_ns, first_open) if v is not None)
    done = max(done, since["done_ns"] or 0)
    settled = packets.where((F.col("sent_ns") >= (since["done_ns"] or 0)) & (F.col("sent_ns") < done))
    kept = packets.where(F.greatest("last_ns", "sent_ns") >= done).agg(F.min("first_ns")).first()[0]
    low = min(v for v in (kept, done) if v is not None)
    delays = materialize(settled.withColumn("delay_ns", F.col("received_ns") - F.col("sent_ns")))
    packets.unpersist()
    return delays, {"done_ns": done, "max_ns": max_ns, "low_ns": low}


def delay_to_jitter_writer(
    flows: DataFrame, delays: Target, jitter: Target, cursors: DataFrame, state_dir: str, clock: dt.datetime,
    watermark_ns: int = DEFAULT_WATERMARK_NS, gap_ns: int = DEFAULT_PACKET_GAP_NS,
):
    """A ``foreachBatch`` function for both linked jobs: captures become stored delays, and these become stored jitter.

    Settled delays are added to the series ``delays`` in send order, unless
    their packet is already there. Jitter is computed from the rows that the
    series gained since the last trigger, at first from each flow's cursor on.
    Both tables keep their own columns, with continuing ids.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tables, marks = HourlyTables(spark, state_dir), HourlyTables(spark, os.path.join(state_dir, "marks"))
        if tables.record(batch_id) is not None:
            return
        mark = marks.result(batch_id - 1).first().asDict() if batch_id else dict.fromkeys(("done_ns", "max_ns", "low_ns", "last_id"))
        new, since = settled_delays(tables, batch, flows, mark, watermark_ns, gap_ns)
        store_new_delays(new, delays, clock)

        last, series = _state(tables, batch_id), read_target(spark, delays)
        numbered = numbered_on(pending_delays(series.where(F.col("id") > (mark["last_id"] or 0)), cursors), last).persist()
        rows, stored = paired(numbered), read_target(spark, jitter)
        if stored is None:
            stored = spark.createDataFrame([], "id long")
        placed = numbered_after(rows, stored, ["handle_id"], floor_div("handle_id", ID_BUCKET))
        placed = placed.select("id", F.col("jitter_ns").alias("jitter"), "handle_id", created_at(clock).alias("create_at"))
        append_once(placed, jitter, ["handle_id"], os.path.join(state_dir, "begun"), batch_id)
        since["last_id"] = series.agg(F.max("id")).first()[0]
        if marks.record(batch_id) is None:
            marks.finish(batch_id, {}, spark.createDataFrame([since], "done_ns long, max_ns long, low_ns long, last_id long"))
        tables.finish(batch_id, {}, last_delays(numbered, last))
        numbered.unpersist()

    return run
