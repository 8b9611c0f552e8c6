"""Streaming metric queries: each returns the streaming DataFrame its sink writes.

All of them start from ``timed_captures`` (typed, de-duplicated, watermarked)
and use Spark's own stateful operators: ``session_window`` for packets and
running aggregates in complete mode for whole-input figures. Throughput and
rates per fixed window are in ``windows``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netgauge.operators.joins import broadcast_if_small, flow_endpoints
from netgauge.schema import (
    DEFAULT_PACKET_GAP_NS,
    OSPF_DATABASE_DESCRIPTION,
    OSPF_LINK_STATE_ACK,
    OSPF_STACK,
    PACKET_KEY,
    PROBE_STACK,
)
from netgauge.streaming.source import END_MARKER_NS, keep, scaled_interval

def _session(gap_ns: int):
    # A session joins captures at most gap_ns apart; one scaled microsecond more makes the bound inclusive.
    return F.session_window("event_time", scaled_interval(gap_ns + 1)).alias("session")


def probe_delay_stream(timed: DataFrame, flows: DataFrame, gap_ns: int = DEFAULT_PACKET_GAP_NS) -> DataFrame:
    """Per probe packet of a catalogued flow: sent, received and delay, emitted once its gap closes."""
    probes = keep(timed, F.col("protocols") == PROBE_STACK)
    fl = broadcast_if_small(flow_endpoints(flows))
    matched = probes.join(fl, ["ip_src", "ip_dst"]).withColumn("is_sent", F.col("eth_src") == F.col("src_mac")).withColumn(
        "is_received", F.col("eth_dst") == F.col("dst_mac")
    )
    packets = matched.groupBy(_session(gap_ns), *PACKET_KEY).agg(
        F.min(F.when(F.col("is_sent"), F.col("ts_ns"))).alias("sent_ns"),
        F.max(F.when(F.col("is_received"), F.col("ts_ns"))).alias("received_ns"),
    )
    return packets.where(F.col("sent_ns").isNotNull()).select(
        "ip_src", "ip_dst", "ip_id", "tcp_seq", "sent_ns", "received_ns",
        (F.col("received_ns") - F.col("sent_ns")).alias("delay_ns"),
    )


def hop_count_stream(timed: DataFrame, gap_ns: int = DEFAULT_PACKET_GAP_NS) -> DataFrame:
    """Per probe packet: first capture and hops, emitted once its gap closes."""
    probes = keep(timed, F.col("protocols") == PROBE_STACK)
    packets = probes.groupBy(_session(gap_ns), *PACKET_KEY).agg(
        F.min("ts_ns").alias("first_ns"), F.call_function("div", F.count(F.lit(1)), F.lit(2)).alias("hops")
    )
    return packets.where(F.col("first_ns") < F.lit(END_MARKER_NS)).select(
        "ip_src", "ip_dst", "ip_id", "tcp_seq", "first_ns", "hops"
    )


def convergence_stream(typed: DataFrame) -> DataFrame:
    """Running first database description and last acknowledgment over all OSPF captures so far.

    Minimum and maximum ignore repeated documents, so no de-duplication state is needed.
    """
    ospf = typed.where((F.col("protocols") == OSPF_STACK) & F.col("ts_ns").isNotNull())
    return ospf.agg(
        F.min(F.when(F.col("ospf_type") == OSPF_DATABASE_DESCRIPTION, F.col("ts_ns"))).alias("start_ns"),
        F.max(F.when(F.col("ospf_type") == OSPF_LINK_STATE_ACK, F.col("ts_ns"))).alias("end_ns"),
    )


def port_totals_stream(timed: DataFrame) -> DataFrame:
    """Running bytes and captures per sending MAC (one state row per MAC)."""
    real = timed.where(F.col("ts_ns") < F.lit(END_MARKER_NS))
    return real.groupBy("eth_src").agg(
        F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("total_bytes"), F.count(F.lit(1)).alias("captures")
    )
