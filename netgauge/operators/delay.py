"""End-to-end delay of probe packets, per catalogued flow.

A probe capture is sent when its ``eth_src`` is the flow's source MAC and
received when its ``eth_dst`` is the destination MAC. A packet's delay runs from
its earliest sent capture to its latest received capture; a packet never
received has a NULL delay, and negative values (clock skew) are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netgauge.operators.joins import attach_flows
from netgauge.operators.packets import label_packets, packet_rollup, probe_captures
from netgauge.schema import DEFAULT_PACKET_GAP_NS, PACKET_KEY

DELAY_COLUMNS = ("ip_src", "ip_dst", "ip_id", "tcp_seq", "sent_ns", "received_ns", "delay_ns")
# Received captures of one packet that are paired in one task.
SLICE_CAPTURES = 1000


def flow_probe_packets(captures: DataFrame, flows: DataFrame, gap_ns: int = DEFAULT_PACKET_GAP_NS) -> DataFrame:
    """Probe captures of catalogued flows, labelled with their packet (``first_ns``) and sent/received flags."""
    probes = probe_captures(captures).select(*PACKET_KEY, "ts_ns", "doc_id", "eth_src", "eth_dst")
    return label_packets(attach_flows(probes, flows), gap_ns)


def flow_packet_spans(captures: DataFrame, flows: DataFrame, gap_ns: int = DEFAULT_PACKET_GAP_NS) -> DataFrame:
    """One row per probe packet of a catalogued flow: first and last capture, send and receive time."""
    probes = probe_captures(captures).select(*PACKET_KEY, "ts_ns", "eth_src", "eth_dst")
    return packet_spans(attach_flows(probes, flows), gap_ns)


def packet_spans(flagged: DataFrame, gap_ns: int = DEFAULT_PACKET_GAP_NS) -> DataFrame:
    """``flow_packet_spans`` from probe captures that already carry ``is_sent`` and ``is_received``."""
    return packet_rollup(
        flagged.select(*PACKET_KEY, "ts_ns", "is_sent", "is_received"),
        [
            F.max("ts_ns").alias("_last"),
            F.min(F.when(F.col("is_sent"), F.col("ts_ns"))).alias("_sent"),
            F.max(F.when(F.col("is_received"), F.col("ts_ns"))).alias("_received"),
        ],
        [F.max("_last").alias("last_ns"), F.min("_sent").alias("sent_ns"), F.max("_received").alias("received_ns")],
        gap_ns=gap_ns,
    )


def probe_delays(captures: DataFrame, flows: DataFrame, gap_ns: int = DEFAULT_PACKET_GAP_NS) -> DataFrame:
    """One row per sent probe packet of a catalogued flow: send, receive and delay in nanoseconds."""
    return flow_packet_spans(captures, flows, gap_ns).where(F.col("sent_ns").isNotNull()).select(
        "ip_src",
        "ip_dst",
        "ip_id",
        "tcp_seq",
        "sent_ns",
        "received_ns",
        (F.col("received_ns") - F.col("sent_ns")).alias("delay_ns"),
    )


def first_probe_delay(delays: DataFrame) -> DataFrame:
    """Per flow, the packet with the smallest ``sent_ns`` (ties by ``ip_id``, then ``tcp_seq``).

    A grouped ``min_by`` rather than a window: it pre-aggregates map-side, so a
    flow with most of the traffic costs one small row per task.
    """
    first = delays.groupBy("ip_src", "ip_dst").agg(
        F.min_by(F.struct(*DELAY_COLUMNS[2:]), F.struct("sent_ns", "ip_id", "tcp_seq")).alias("_p")
    )
    return first.select("ip_src", "ip_dst", *[F.col("_p")[c].alias(c) for c in DELAY_COLUMNS[2:]])


def send_receive_pairs(captures: DataFrame, flows: DataFrame, gap_ns: int = DEFAULT_PACKET_GAP_NS) -> DataFrame:
    """Each sent probe capture paired with every received capture of the same packet.

    An equi-join on the packet identity; a sent capture with no received
    capture keeps one row with NULL received fields. A packet received more than
    ``SLICE_CAPTURES`` times is cut into slices of its received captures, each
    joined on its own, so that its pairs spread over several tasks.
    """
    labelled = flow_probe_packets(captures, flows, gap_ns).withColumn("_pk", F.struct(*PACKET_KEY, "first_ns"))
    times = F.count(F.when(F.col("is_received"), 1)).over(Window.partitionBy("_pk"))
    labelled = labelled.withColumn("_slices", (1 + F.floor(times / SLICE_CAPTURES)).cast("int"))
    sent = labelled.where(F.col("is_sent")).select(
        "_pk", "ip_src", "ip_dst", "ip_id", "tcp_seq", "_slices",
        F.col("doc_id").alias("sent_doc_id"), F.col("ts_ns").alias("sent_ns"),
        F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)).alias("_slice"),
    )
    received = labelled.where(F.col("is_received")).select(
        "_pk", F.pmod(F.xxhash64("doc_id"), F.col("_slices")).cast("int").alias("_slice"),
        F.col("doc_id").alias("received_doc_id"), F.col("ts_ns").alias("received_ns"), F.lit(True).alias("_met"),
    )
    # A slice may be empty, but a packet of several slices was received.
    pairs = sent.join(received, ["_pk", "_slice"], "left").where(F.col("_met") | (F.col("_slices") == 1))
    return pairs.select(
        "ip_src", "ip_dst", "ip_id", "tcp_seq", "sent_doc_id", "sent_ns", "received_doc_id", "received_ns"
    )


def first_packet_per_flow(captures: DataFrame, flows: DataFrame) -> DataFrame:
    """Per catalogued flow, its earliest sent probe capture (ties by ``doc_id``).

    A grouped ``min_by`` keyed on ``(ts_ns, doc_id)``, so a busy flow costs one
    candidate row per task rather than a sort of all its probes.
    """
    sent = attach_flows(probe_captures(captures), flows).where(F.col("is_sent"))
    first = sent.groupBy("ip_src", "ip_dst").agg(
        F.min_by(F.struct("doc_id", "ts_ns", "ip_id", "tcp_seq", "eth_dst", "length"), F.struct("ts_ns", "doc_id")).alias("_c")
    )
    return first.select("ip_src", "ip_dst", "_c.*")
