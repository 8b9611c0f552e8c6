"""Streaming jobs run over a data folder's whole capture table until its input ends.

Each job starts its streaming query with a fresh checkpoint and output under
the session's checkpoint folder, drains the input (end-of-input included), and
returns the stored output table, which then equals the matching batch job.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netgauge.functions.timebins import floor_div
from netgauge.operators.ingest import capture_columns
from netgauge.operators.jitter import FLOW, ID_BUCKET, jitter_cursors
from netgauge.operators.ordering import running_number
from netgauge.plans.captures import CAPTURE_INGEST_SQL
from netgauge.plans.common import TYPED_CAPTURES_SQL, flows, table, table_path
from netgauge.plans.delay import PROBE_DELAY_SERIES_SQL
from netgauge.plans.jitter import DELAY_SERIES_NUMBERED_SQL, STORED_JITTER_RESUME_SQL
from netgauge.plans.loss import HOTSPOT_MIN_RATE, HOTSPOT_MIN_SENT, PACKET_LOSS_WINDOWS_SQL
from netgauge.plans.packets import PROBE_HOP_COUNT_SQL
from netgauge.plans.reports import FLOW_HEALTH_SUMMARY_SQL
from netgauge.plans.routing import ROUTE_CONVERGENCE_SQL
from netgauge.plans.storing import RESULTS, stored_copy
from netgauge.plans.throughput import (
    LINK_THROUGHPUT_WINDOWS_SQL,
    PORT_THROUGHPUT_WINDOWS_SQL,
    TOP_TALKER_PORTS_SQL,
)
from netgauge.session import new_work_dir
from netgauge.sinks.tables import Target, read_target
from netgauge.streaming import jobs
from netgauge.streaming.health import read_flow_health
from netgauge.streaming.jitter import pending_delays


def _paths(spark: SparkSession, name: str) -> tuple[str, str, str]:
    work = new_work_dir(spark, name)
    return work, os.path.join(work, "checkpoint"), os.path.join(work, "control")


def _stored(spark: SparkSession, target: Target, schema: str) -> DataFrame:
    """The rows that a stream stored, in the columns of ``schema``; none if it had nothing to store."""
    stored, none = read_target(spark, target), spark.createDataFrame([], schema)
    return none if stored is None else stored.select(none.columns)


def stream_capture_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The canonical capture table as kept current by the ingest stream."""
    work, ck, _ = _paths(spark, "stream-capture-ingest")
    canonical = Target(os.path.join(work, "captures"), partition_by=("capture_date",))
    quarantine = Target(os.path.join(work, "quarantine"))
    source = table_path(data_dir, "capture_log")
    jobs.run_to_end(lambda trig, ctl: jobs.start_capture_ingest(spark, source, canonical, quarantine, ck, trig), None)
    return capture_columns(spark.read.parquet(canonical.path))


def stream_probe_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-packet probe delay as stored by the delay stream."""
    work, ck, ctl = _paths(spark, "stream-probe-delay")
    out = Target(os.path.join(work, "delays"))
    source, fl = table_path(data_dir, "capture_log"), flows(spark, data_dir)
    jobs.run_to_end(lambda trig, c: jobs.start_probe_delay(spark, source, fl, out, ck, trig, c), ctl)
    return spark.read.parquet(out.path).drop("day")


def stream_hop_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-packet hop count as stored by the hop stream."""
    work, ck, ctl = _paths(spark, "stream-hop-count")
    out = Target(os.path.join(work, "hops"))
    source = table_path(data_dir, "capture_log")
    jobs.run_to_end(lambda trig, c: jobs.start_hop_count(spark, source, out, ck, trig, c), ctl)
    return spark.read.parquet(out.path).drop("day")


def stream_port_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """500 ms port throughput as stored by the port stream."""
    work, ck, ctl = _paths(spark, "stream-port-throughput")
    out = Target(os.path.join(work, "ports"))
    source = table_path(data_dir, "capture_log")
    jobs.run_to_end(lambda trig, c: jobs.start_port_throughput(spark, source, out, ck, trig, c), ctl)
    return _stored(spark, out, RESULTS["port"])


def stream_link_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """500 ms link throughput as stored by the link stream."""
    work, ck, ctl = _paths(spark, "stream-link-throughput")
    out = Target(os.path.join(work, "links"))
    source = table_path(data_dir, "capture_log")
    jobs.run_to_end(lambda trig, c: jobs.start_link_throughput(spark, source, out, ck, trig, c), ctl)
    return _stored(spark, out, RESULTS["link"])


def stream_capture_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captures per minute and protocol stack as stored by the rate stream."""
    work, ck, ctl = _paths(spark, "stream-capture-rate")
    out = Target(os.path.join(work, "rates"))
    source = table_path(data_dir, "capture_log")
    jobs.run_to_end(lambda trig, c: jobs.start_capture_rate(spark, source, out, ck, trig, c), ctl)
    return _stored(spark, out, "minute_start_ns long, protocols string, captures long, total_bytes long")


def _latest_batch(df: DataFrame) -> DataFrame:
    """Rows stored by the last trigger (each trigger stores the full running result)."""
    last = df.agg(F.max("batch_id")).first()[0]
    return df.where(F.col("batch_id") == F.lit(last)).drop("batch_id")


def stream_route_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running convergence figure after the whole capture table."""
    work, ck, _ = _paths(spark, "stream-route-convergence")
    out = Target(os.path.join(work, "convergence"))
    source = table_path(data_dir, "capture_log")
    jobs.run_to_end(lambda trig, c: jobs.start_route_convergence(spark, source, out, ck, trig), None)
    stored = read_target(spark, out)
    if stored is None:
        return spark.createDataFrame([], "start_ns bigint, end_ns bigint, convergence_ns bigint")
    return _latest_batch(stored).select("start_ns", "end_ns", "convergence_ns")


def stream_top_talkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running top-ten ranking after the whole capture table."""
    work, ck, _ = _paths(spark, "stream-top-talkers")
    out = Target(os.path.join(work, "top"))
    source = table_path(data_dir, "capture_log")
    jobs.run_to_end(lambda trig, c: jobs.start_top_talkers(spark, source, out, ck, 10, trig), None)
    return _latest_batch(spark.read.parquet(out.path)).select("rank", "eth_src", "total_bytes", "captures")


def stream_stored_jitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jitter emitted by the stored-jitter stream after the whole delay table."""
    work, ck, _ = _paths(spark, "stream-stored-jitter")
    out = Target(os.path.join(work, "jitter"))
    source, stored = table_path(data_dir, "delay_history"), table(spark, data_dir, "jitter_history")
    jobs.run_to_end(lambda trig, c: jobs.start_stored_jitter(spark, source, stored, out, ck, trig), None)
    stored = read_target(spark, out)
    if stored is None:
        return spark.createDataFrame([], "ip_src string, ip_dst string, handle_id bigint, jitter_ns bigint")
    return stored


def stream_packet_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shifted one-second loss as stored by the loss stream."""
    work, ck, ctl = _paths(spark, "stream-packet-loss")
    out = Target(os.path.join(work, "loss"))
    source, fl = table_path(data_dir, "capture_log"), flows(spark, data_dir)
    jobs.run_to_end(lambda trig, c: jobs.start_packet_loss(spark, source, fl, work, out, ck, trig, c), ctl)
    return spark.read.parquet(out.path).drop("day")


def _alerts(loss: DataFrame) -> DataFrame:
    return loss.where((F.col("sent") >= HOTSPOT_MIN_SENT) & (F.col("loss_rate") >= HOTSPOT_MIN_RATE))


def stream_loss_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss alerts emitted once each by the loss stream."""
    work, ck, ctl = _paths(spark, "stream-loss-alerts")
    out = Target(os.path.join(work, "alerts"))
    source, fl = table_path(data_dir, "capture_log"), flows(spark, data_dir)
    jobs.run_to_end(lambda trig, c: jobs.start_packet_loss(spark, source, fl, work, out, ck, trig, c, _alerts), ctl)
    return _stored(spark, out, RESULTS["loss"])


def new_jitter_rows(delays: DataFrame, jitter: DataFrame, cursors: DataFrame) -> DataFrame:
    """Stored jitter past each flow's cursor, by the later delay's number in the flow's series since then."""
    series = running_number(pending_delays(delays, cursors), FLOW, ["id"], floor_div("id", ID_BUCKET))
    found = jitter.select(F.col("handle_id").alias("id"), F.col("jitter").alias("jitter_ns"))
    return series.join(found, "id").select(*FLOW, "seq", "jitter_ns")


def stream_delay_to_jitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The jitter that the linked delay and jitter jobs add to what was stored before, as one stream."""
    work, ck, ctl = _paths(spark, "stream-delay-to-jitter")
    delays = stored_copy(table(spark, data_dir, "delay_history"), "delay-history")
    jitter = stored_copy(table(spark, data_dir, "jitter_history"), "jitter-history")
    cursors = jitter_cursors(table(spark, data_dir, "delay_history"), table(spark, data_dir, "jitter_history"))
    source, fl, clock = table_path(data_dir, "capture_log"), flows(spark, data_dir), dt.datetime.now(dt.timezone.utc)
    jobs.run_to_end(lambda trig, c: jobs.start_delay_to_jitter(spark, source, fl, delays, jitter, work, ck, clock, trig, c), ctl)
    return new_jitter_rows(read_target(spark, delays), read_target(spark, jitter), cursors)


def stream_flow_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """The health line of every catalogued flow as kept current by the health stream."""
    work, ck, _ = _paths(spark, "stream-flow-health")
    source, fl, health = table_path(data_dir, "capture_log"), flows(spark, data_dir), os.path.join(work, "health")
    jobs.run_to_end(lambda trig, c: jobs.start_flow_health(spark, source, fl, health, ck, trig), None)
    return read_flow_health(spark, health)


# Once a stream has consumed its whole input, its stored output equals the batch
# result, so the batch SQL states what each stream returns.
STREAM_CAPTURE_INGEST_SQL = CAPTURE_INGEST_SQL
STREAM_PROBE_DELAY_SQL = PROBE_DELAY_SERIES_SQL
STREAM_STORED_JITTER_SQL = STORED_JITTER_RESUME_SQL
STREAM_PACKET_LOSS_SQL = PACKET_LOSS_WINDOWS_SQL
STREAM_PORT_THROUGHPUT_SQL = PORT_THROUGHPUT_WINDOWS_SQL
STREAM_LINK_THROUGHPUT_SQL = LINK_THROUGHPUT_WINDOWS_SQL
STREAM_HOP_COUNT_SQL = PROBE_HOP_COUNT_SQL
STREAM_ROUTE_CONVERGENCE_SQL = ROUTE_CONVERGENCE_SQL
STREAM_TOP_TALKERS_SQL = TOP_TALKER_PORTS_SQL
STREAM_DELAY_TO_JITTER_SQL = DELAY_SERIES_NUMBERED_SQL + """
SELECT star_port AS ip_src, end_port AS ip_dst, seq, CAST(delay - prev AS BIGINT) AS jitter_ns FROM n WHERE seq % 2 = 0 AND delay > 0
"""
STREAM_FLOW_HEALTH_SQL = FLOW_HEALTH_SUMMARY_SQL
STREAM_LOSS_ALERTS_SQL = (
    "SELECT * FROM ("
    + PACKET_LOSS_WINDOWS_SQL
    + f") WHERE sent >= {HOTSPOT_MIN_SENT} AND loss_rate >= {HOTSPOT_MIN_RATE}"
)
STREAM_CAPTURE_RATE_SQL = TYPED_CAPTURES_SQL + """
SELECT ts_ns - ts_ns % 60000000000 AS minute_start_ns, protocols, count(*) AS captures,
       CAST(coalesce(sum(length), 0) AS BIGINT) AS total_bytes
FROM captures GROUP BY 1, 2
"""
