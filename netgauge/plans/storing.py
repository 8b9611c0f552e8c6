"""Jobs that store metric results: ingest, and replay-safe inserts into the metric tables.

Each takes its inputs as DataFrames or paths and a ``Target`` for the output
(Parquet folder or JDBC table). Inserts are keyed, so re-running a job over the
same input changes nothing; appends are used only where the table has no key.
File tables keyed by a time are partitioned by its UTC ``day``.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from netgauge.functions.timebins import floor_div
from netgauge.operators import delay as delay_ops
from netgauge.operators import jitter as jitter_ops
from netgauge.operators import loss as loss_ops
from netgauge.operators import packets, routing, throughput
from netgauge.operators.ingest import quarantined_captures, storable_captures
from netgauge.operators.ordering import running_number
from netgauge.session import materialize, new_work_dir
from netgauge.sinks.render import created_at, render_link_results
from netgauge.sinks.snapshots import upsert_documents
from netgauge.sinks.tables import Target, absent_rows, append, insert_by_day, insert_if_absent, read_target
from netgauge.sources.captures import read_raw_captures

DELAY_HISTORY = (
    "id bigint, star_port string, end_port string, ip_id string, tcp_seq string, delay bigint, create_at string"
)
JITTER_HISTORY = "id bigint, jitter bigint, handle_id bigint, create_at string"
DELAY_KEY = ["ip_src", "ip_dst", "ip_id", "tcp_seq", "sent_ns"]


# The columns of the stored metric tables.
RESULTS = {
    "delay": "ip_src string, ip_dst string, ip_id string, tcp_seq long, sent_ns long, received_ns long, delay_ns long",
    "loss": "ip_src string, ip_dst string, start_ns long, end_ns long, shift_ns long, sent long, received long, loss_rate double",
    "port": "eth_src string, start_ns long, end_ns long, total_bytes long, bytes_per_s double, last_ns long",
    "link": "eth_src string, eth_dst string, ip_src string, ip_dst string, start_ns long, end_ns long, total_bytes long, bytes_per_s double",
    "hops": "ip_src string, ip_dst string, ip_id string, tcp_seq long, first_ns long, hops long",
    "convergence": "start_ns long, end_ns long, convergence_ns long",
}


def stored_result(spark: SparkSession, schema: str | StructType, store: Callable[[Target], None]) -> DataFrame:
    """Run a storing job into a fresh table of the work folder and read back its rows, in the columns of ``schema``."""
    target = Target(os.path.join(new_work_dir(spark, "results"), "rows"))
    store(target)
    stored, none = read_target(spark, target), spark.createDataFrame([], schema)
    return none if stored is None else stored.select(none.columns)


def stored_copy(table: DataFrame, name: str) -> Target:
    """A copy of a stored table in the work folder, for a job that adds rows to it."""
    target = Target(os.path.join(new_work_dir(table.sparkSession, name), "rows"))
    append(table, target)
    return target


def ingest_captures(
    spark: SparkSession, source: str, canonical: Target, quarantine: Target, fmt: str = "parquet", **options
) -> None:
    """Type and clean a raw capture export into the canonical table and the quarantine.

    The canonical table is partitioned by capture date and keyed by
    ``(capture_date, doc_id)``, so the anti-join against stored rows reads only
    the dates present in the new input. A missing source reads as no rows.
    """
    raw = read_raw_captures(spark, source, fmt, **options)
    canonical = Target(canonical.path, canonical.fmt, canonical.options, canonical.partition_by or ("capture_date",))
    insert_if_absent(storable_captures(raw), canonical, ["capture_date", "doc_id"])
    insert_if_absent(quarantined_captures(raw), quarantine, ["doc_id"], unique=True)


def store_probe_delays(captures: DataFrame, flows: DataFrame, target: Target) -> None:
    """Insert each probe packet's delay once, keyed by flow, packet key and send time."""
    insert_by_day(delay_ops.probe_delays(captures, flows), target, DELAY_KEY, "sent_ns", unique=True)


def store_first_probe_delay(captures: DataFrame, flows: DataFrame, target: Target) -> None:
    """Insert each flow's first-probe delay unless that packet is already stored."""
    first = delay_ops.first_probe_delay(delay_ops.probe_delays(captures, flows))
    insert_if_absent(first, target, ["ip_src", "ip_dst", "ip_id", "tcp_seq"])


def numbered_after(rows: DataFrame, stored: DataFrame, order: list[str], bucket: Column) -> DataFrame:
    """``rows`` with ``id`` counting up from the largest stored one, in ``order`` (``bucket`` never falls along it)."""
    largest = stored.agg(F.max("id")).first()[0] or 0
    numbered = running_number(rows.withColumn("_all", F.lit(0)), ["_all"], order, bucket)
    return numbered.withColumn("id", F.col("seq") + F.lit(largest)).drop("_all", "seq")


def store_new_delays(delays: DataFrame, history: Target, clock: dt.datetime) -> None:
    """Append measured delays whose packet is not in the delay series yet, in its columns, with continuing ids.

    A packet is known by flow, IP id and TCP sequence number; of several new
    delays that share them, the earliest sent is stored.
    """
    key = ["ip_src", "ip_dst", "ip_id", "tcp_seq"]
    stored = read_target(delays.sparkSession, history)
    if stored is None:
        stored = delays.sparkSession.createDataFrame([], DELAY_HISTORY)
    have = stored.select(
        F.col("star_port").alias("ip_src"), F.col("end_port").alias("ip_dst"), "ip_id",
        F.expr("try_cast(tcp_seq AS BIGINT)").alias("tcp_seq"),
    )
    first = delays.where("delay_ns is not null").groupBy(*key).agg(
        F.min_by(F.struct("sent_ns", "delay_ns"), "sent_ns").alias("first")
    )
    new = absent_rows(first.select(*key, "first.sent_ns", "first.delay_ns"), have, key)
    rows = numbered_after(materialize(new), stored, ["sent_ns", *key], floor_div("sent_ns", 60 * 1_000_000_000))
    append(
        rows.select(
            "id", F.col("ip_src").alias("star_port"), F.col("ip_dst").alias("end_port"), "ip_id",
            F.col("tcp_seq").cast("string").alias("tcp_seq"), F.col("delay_ns").alias("delay"),
            created_at(clock).alias("create_at"),
        ),
        history,
    )


def store_jitter(stored_delays: DataFrame, jitter_target: Target, clock: dt.datetime) -> DataFrame:
    """Append new disjoint-pair jitter past each flow's stored cursor, and return the new rows.

    Rows are stored in the jitter table's own columns, with continuing ids and a
    creation time. The table is the cursor, so a re-run right after the append
    finds nothing new.
    """
    spark = stored_delays.sparkSession
    stored = read_target(spark, jitter_target)
    if stored is None:
        stored = spark.createDataFrame([], JITTER_HISTORY)
    new = materialize(jitter_ops.stored_jitter_resume(stored_delays, stored.select("handle_id")))
    rows = numbered_after(new, stored, ["handle_id"], floor_div("handle_id", jitter_ops.ID_BUCKET))
    append(rows.select("id", F.col("jitter_ns").alias("jitter"), "handle_id", created_at(clock).alias("create_at")), jitter_target)
    return new


def store_packet_loss(captures: DataFrame, flows: DataFrame, target: Target) -> None:
    """Insert each flow's shifted one-second loss windows once."""
    loss = loss_ops.packet_loss_windows(captures, flows, delay_ops.probe_delays(captures, flows))
    insert_by_day(loss, target, ["ip_src", "ip_dst", "start_ns"], "start_ns", unique=True)


def store_port_throughput(captures: DataFrame, target: Target) -> None:
    """Insert each MAC's 500 ms windows once."""
    insert_by_day(throughput.port_throughput_windows(captures), target, ["eth_src", "start_ns"], "start_ns", unique=True)


def store_link_throughput(captures: DataFrame, target: Target, clock: dt.datetime) -> DataFrame:
    """Append link throughput in the stored layout (type 'link', epoch text times), each window once; returns the windows."""
    windows = materialize(throughput.link_throughput_windows(captures))
    rendered = render_link_results(windows, clock)
    insert_if_absent(rendered, target, ["eth_src", "eth_dst", "ip_src", "ip_dst", "start_time"], unique=True)
    return windows


def store_hop_counts(captures: DataFrame, target: Target) -> None:
    """Append each probe packet's hop count once."""
    insert_by_day(packets.probe_hop_count(captures), target, ["ip_src", "ip_dst", "ip_id", "tcp_seq", "first_ns"], "first_ns", unique=True)


def store_route_convergence(captures: DataFrame, target: Target, clock: dt.datetime) -> None:
    """Append the current convergence figure with a creation time."""
    append(routing.route_convergence(captures).withColumn("create_at", created_at(clock)), target)


def upsert_keyed_writes(spark: SparkSession, writes: DataFrame, store_root: str) -> int:
    """Apply keyed writes to the snapshot store; returns the new snapshot number."""
    return upsert_documents(spark, writes, store_root)
