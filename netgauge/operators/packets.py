"""Packets rebuilt from captures: hop count, path, per-link delay and key reuse.

A packet is seen once at each end of every link it crosses. Captures sharing
the packet key ``(ip_src, ip_dst, protocols, ip_id, tcp_seq)`` are one packet,
split where consecutive captures are more than ``gap_ns`` apart, because the
16-bit IP id wraps and pure ACKs repeat their sequence number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netgauge.functions.timebins import floor_div
from netgauge.operators.joins import attach_flows
from netgauge.operators.ordering import (
    bucket_key,
    chain_buckets,
    gap_bucket,
    gap_sessions,
    join_null_safe,
    running_number,
)
from netgauge.schema import DATA_STACK, DEFAULT_PACKET_GAP_NS, NS_PER_SECOND, PACKET_KEY, PROBE_STACK

PACKET_ID = (*PACKET_KEY, "first_ns")


def probe_captures(captures: DataFrame) -> DataFrame:
    """Captures of TCP probes (no payload) with a usable time."""
    return captures.where((F.col("protocols") == PROBE_STACK) & F.col("ts_ns").isNotNull())


def label_packets(captures: DataFrame, gap_ns: int = DEFAULT_PACKET_GAP_NS) -> DataFrame:
    """Add ``first_ns``, the earliest capture of each row's packet; with the key it names the packet."""
    return gap_sessions(captures, PACKET_KEY, "ts_ns", gap_ns, out_col="first_ns")


def packet_rollup(
    captures: DataFrame,
    partial: Sequence[Column],
    final: Sequence[Column],
    by: Sequence[str] = (),
    gap_ns: int = DEFAULT_PACKET_GAP_NS,
) -> DataFrame:
    """Aggregate captures per packet (and per ``by`` columns) without labelling single rows.

    ``partial`` aggregates run per ``(packet key, gap bucket, by)`` with a
    map-side pre-aggregation; ``final`` aggregates combine them per
    ``(packet, by)``. Buckets are chained into packets on one row per bucket,
    so a packet key reused all day costs one row per second, not a sort of all
    its captures. Returns the packet key columns, ``first_ns``, ``by`` and the
    final aggregates.
    """
    d = captures.withColumn("_pk", bucket_key(PACKET_KEY)).withColumn("_b", gap_bucket("ts_ns", gap_ns))
    parts = d.groupBy("_pk", "_b", *by).agg(F.min("ts_ns").alias("_bmin"), F.max("ts_ns").alias("_bmax"), *partial)
    if by:
        spans = parts.groupBy("_pk", "_b").agg(F.min("_bmin").alias("_bmin"), F.max("_bmax").alias("_bmax"))
        labels = chain_buckets(spans, "_pk", "_b", gap_ns, "first_ns").select("_pk", "_b", "first_ns")
        labelled = parts.join(labels, ["_pk", "_b"])
    else:
        labelled = chain_buckets(parts, "_pk", "_b", gap_ns, "first_ns")
    out = labelled.groupBy("_pk", "first_ns", *by).agg(*final)
    return out.select(*[F.col("_pk")[k].alias(k) for k in PACKET_KEY], "first_ns", *[c for c in out.columns if c not in ("_pk", "first_ns")])


def hop_counts(packet_captures: DataFrame, gap_ns: int = DEFAULT_PACKET_GAP_NS) -> DataFrame:
    """One row per packet: ``hops`` is its capture count halved and rounded down."""
    counted = packet_rollup(
        packet_captures, [F.count(F.lit(1)).alias("_n")], [F.sum("_n").alias("_n")], gap_ns=gap_ns
    )
    return counted.select(
        "ip_src", "ip_dst", "ip_id", "tcp_seq", "first_ns",
        F.call_function("div", F.col("_n"), F.lit(2)).cast("bigint").alias("hops"),
    )


def probe_hop_count(captures: DataFrame, gap_ns: int = DEFAULT_PACKET_GAP_NS) -> DataFrame:
    """Hop count of every probe packet, catalogued flow or not."""
    return hop_counts(probe_captures(captures).select(*PACKET_KEY, "ts_ns"), gap_ns)


def hop_count_endpoint_macs(captures: DataFrame, flows: DataFrame, gap_ns: int = DEFAULT_PACKET_GAP_NS) -> DataFrame:
    """Hop count counting only captures that carry both endpoint MACs of a catalogued flow.

    This is the literal per-capture filter: on a routed path no capture carries
    both the sender's and the receiver's MAC, so such flows give no rows.
    """
    fp = attach_flows(probe_captures(captures), flows).where(F.col("is_sent") & F.col("is_received"))
    return hop_counts(fp.select(*PACKET_KEY, "ts_ns"), gap_ns)


def packet_links(
    captures: DataFrame, gap_ns: int = DEFAULT_PACKET_GAP_NS, stacks: Sequence[str] = (PROBE_STACK,)
) -> DataFrame:
    """Per packet and link ``(eth_src, eth_dst)``: captures and first and last capture time.

    Packets are those of the given exact protocol stacks (probes by default).
    """
    probes = captures.where(F.col("protocols").isin(*stacks) & F.col("ts_ns").isNotNull()).select(
        *PACKET_KEY, "ts_ns", "eth_src", "eth_dst"
    )
    return packet_rollup(
        probes,
        [F.count(F.lit(1)).alias("_n")],
        [
            F.sum("_n").alias("captures"),
            F.min("_bmin").alias("link_first_ns"),
            F.max("_bmax").alias("link_last_ns"),
        ],
        by=("eth_src", "eth_dst"),
        gap_ns=gap_ns,
    )


def packet_path_trace(captures: DataFrame, gap_ns: int = DEFAULT_PACKET_GAP_NS) -> DataFrame:
    """The ordered links each probe packet crossed, as ``'eth_src>eth_dst'`` strings.

    Links are ordered by the first time each was seen, ties in code-point order.
    A packet's list holds its distinct links, which the network's size bounds.
    """
    links = packet_links(captures, gap_ns).withColumn(
        "link", F.concat_ws(">", "eth_src", "eth_dst")
    )
    paths = links.groupBy(*PACKET_ID).agg(
        F.sort_array(F.collect_list(F.struct("link_first_ns", "link"))).alias("_hops")
    )
    return paths.select(
        "ip_src",
        "ip_dst",
        "ip_id",
        "tcp_seq",
        "first_ns",
        F.transform("_hops", lambda h: h["link"]).alias("path"),
        F.size("_hops").cast("int").alias("links"),
    )


def flow_route_changes(path_trace: DataFrame) -> DataFrame:
    """Distinct routes per IP pair, with packet counts and first and last use of each."""
    routes = path_trace.groupBy("ip_src", "ip_dst", "path").agg(
        F.count(F.lit(1)).alias("packets"), F.min("first_ns").alias("first_ns"), F.max("first_ns").alias("last_ns")
    )
    per_pair = routes.groupBy("ip_src", "ip_dst").agg(F.count(F.lit(1)).alias("routes"))
    return join_null_safe(routes, per_pair, ["ip_src", "ip_dst"]).select(
        "ip_src", "ip_dst", "path", "packets", "first_ns", "last_ns", "routes"
    )


def hop_count_distribution(hops: DataFrame) -> DataFrame:
    """Packets per IP pair and hop count, with the share of the pair's packets."""
    counts = hops.groupBy("ip_src", "ip_dst", "hops").agg(F.count(F.lit(1)).alias("packets"))
    totals = counts.groupBy("ip_src", "ip_dst").agg(F.sum("packets").alias("_total"))
    return join_null_safe(counts, totals, ["ip_src", "ip_dst"]).select(
        "ip_src", "ip_dst", "hops", "packets", (F.col("packets") / F.col("_total")).cast("double").alias("share")
    )


def per_link_delay(captures: DataFrame, gap_ns: int = DEFAULT_PACKET_GAP_NS) -> DataFrame:
    """Time a probe takes across each link, from the two captures at the link's ends.

    Only links seen exactly twice in a packet give a sample.
    """
    links = packet_links(captures, gap_ns).where(F.col("captures") == 2)
    sample = F.col("link_last_ns") - F.col("link_first_ns")
    return links.groupBy("eth_src", "eth_dst").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg(sample).cast("double").alias("mean_ns"),
        F.min(sample).alias("min_ns"),
        F.max(sample).alias("max_ns"),
    )


def packet_stretches(captures: DataFrame, gap_ns: int = DEFAULT_PACKET_GAP_NS) -> DataFrame:
    """The time between every two neighbouring captures of a probe packet, with the links they were taken on.

    Equal links bound the link itself, different ones the device between them.
    Captures are ordered in pieces of one second, so a packet key that never
    rests is not sorted in one task.
    """
    probes = probe_captures(captures).select(*PACKET_KEY, "ts_ns", "eth_src", "eth_dst")
    named = label_packets(probes, gap_ns).withColumn("link", F.concat_ws(">", "eth_src", "eth_dst"))
    numbered = running_number(named, PACKET_ID, ["ts_ns", "eth_src", "eth_dst"], gap_bucket("ts_ns", gap_ns), ["ts_ns", "link"])
    return numbered.where("seq > 1").select(
        *PACKET_ID, F.col("prev_link").alias("from_link"), F.col("link").alias("to_link"), (F.col("ts_ns") - F.col("prev_ts_ns")).alias("took_ns")
    )


def delay_causes(outliers: DataFrame, spans: DataFrame, stretches: DataFrame) -> DataFrame:
    """For each slow probe packet, the stretch of its way that held it up longest.

    A stretch's hold-up is its time above the shortest that any packet took
    between the same links. ``spans`` names the packet (``first_ns``) of each
    outlier. Packets captured once have no stretch and keep their row.
    """
    key = ["ip_src", "ip_dst", "ip_id", "tcp_seq"]
    packets = join_null_safe(outliers, spans.select(*key, "sent_ns", "first_ns"), [*key, "sent_ns"])
    shortest = stretches.groupBy("from_link", "to_link").agg(F.min("took_ns").alias("least_ns"))
    slow = stretches.withColumn("_packet", F.struct(*key, "first_ns")).join(
        packets.select(F.struct(*key, "first_ns").alias("_packet")), "_packet", "left_semi"
    )
    held = slow.join(shortest, ["from_link", "to_link"]).withColumn("held_ns", F.col("took_ns") - F.col("least_ns"))
    worst = held.groupBy("_packet").agg(F.min(F.struct((-F.col("held_ns")).alias("_rank"), "from_link", "to_link", "held_ns")).alias("_worst"))
    return packets.withColumn("_packet", F.struct(*key, "first_ns")).join(worst, "_packet", "left").select(
        *key, "sent_ns", "delay_ns", "_worst.from_link", "_worst.to_link", "_worst.held_ns"
    )


def packet_key_reuse(hops: DataFrame) -> DataFrame:
    """Packet keys that form two or more packets, with the shortest gap between their starts."""
    key = ["ip_src", "ip_dst", "ip_id", "tcp_seq"]
    numbered = running_number(
        hops.select(*key, "first_ns"), key, ["first_ns"], floor_div("first_ns", 3600 * NS_PER_SECOND), ["first_ns"]
    )
    return (
        numbered.groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("packets"),
            F.min("first_ns").alias("first_ns"),
            F.max("first_ns").alias("last_ns"),
            F.min(F.col("first_ns") - F.col("prev_first_ns")).alias("min_gap_ns"),
        )
        .where(F.col("packets") >= 2)
    )


def per_hop_loss(captures: DataFrame, gap_ns: int = DEFAULT_PACKET_GAP_NS) -> DataFrame:
    """Per link, TCP packets (probes and data) seen at only one of its two ends.

    Every link of a packet's path is captured at both ends, so a link with a
    single capture of a packet lost it on that hop (or lost the capture). The
    rate shows where along paths packets disappear.
    """
    links = packet_links(captures, gap_ns, (PROBE_STACK, DATA_STACK))
    return links.groupBy("eth_src", "eth_dst").agg(
        F.count(F.lit(1)).alias("packets"),
        F.count_if(F.col("captures") == 1).alias("one_ended"),
    ).withColumn("one_ended_rate", (F.col("one_ended") / F.col("packets")).cast("double"))
