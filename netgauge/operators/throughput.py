"""Port and link throughput: bytes per second per sending MAC or per link.

Every capture counts, so a frame seen at both ends of a link counts twice, as
the capture index reports it. A span is either one explicit interval, open at
both ends, or a tumbling width giving epoch-aligned half-open windows so that
no capture falls between two windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netgauge.operators.joins import broadcast_if_small
from netgauge.functions.timebins import window_start
from netgauge.schema import (
    BROADCAST_MAC,
    IPV4_MULTICAST_MAC_PREFIX,
    NS_PER_SECOND,
    THROUGHPUT_WINDOW_NS,
)

LINK_KEY = ("eth_src", "eth_dst", "ip_src", "ip_dst")
HOUR_NS = 3600 * NS_PER_SECOND
MINUTE_NS = 60 * NS_PER_SECOND


def _timed(captures: DataFrame) -> DataFrame:
    return captures.where(F.col("ts_ns").isNotNull())


def _bytes() -> F.Column:
    return F.coalesce(F.sum("length"), F.lit(0)).cast("bigint")


def _rate(total: str, width_ns: int) -> F.Column:
    return (F.col(total) / F.lit(width_ns / NS_PER_SECOND)).cast("double")


def in_open_span(captures: DataFrame, start_ns: int, end_ns: int) -> DataFrame:
    """Captures strictly inside ``(start_ns, end_ns)``; the bounds reach the Parquet scan when ``ts_ns`` is stored."""
    return captures.where((F.col("ts_ns") > F.lit(start_ns)) & (F.col("ts_ns") < F.lit(end_ns)))


def port_throughput_windows(captures: DataFrame, width_ns: int = THROUGHPUT_WINDOW_NS) -> DataFrame:
    """Bytes and bytes per second sent by each MAC in every tumbling window with traffic."""
    w = _timed(captures).withColumn("start_ns", window_start("ts_ns", width_ns))
    agg = w.groupBy("eth_src", "start_ns").agg(_bytes().alias("total_bytes"), F.max("ts_ns").alias("last_ns"))
    return agg.select(
        "eth_src",
        "start_ns",
        (F.col("start_ns") + F.lit(width_ns)).alias("end_ns"),
        "total_bytes",
        _rate("total_bytes", width_ns).alias("bytes_per_s"),
        "last_ns",
    )


def port_throughput_span(captures: DataFrame, start_ns: int, end_ns: int) -> DataFrame:
    """Bytes per second sent by each MAC over one open interval."""
    agg = in_open_span(captures, start_ns, end_ns).groupBy("eth_src").agg(
        _bytes().alias("total_bytes"), F.max("ts_ns").alias("last_ns")
    )
    return agg.select(
        "eth_src",
        F.lit(start_ns).cast("bigint").alias("start_ns"),
        F.lit(end_ns).cast("bigint").alias("end_ns"),
        "total_bytes",
        _rate("total_bytes", end_ns - start_ns).alias("bytes_per_s"),
        "last_ns",
    )


def _ip_captures(captures: DataFrame) -> DataFrame:
    return captures.where(F.col("ip_src").isNotNull() & F.col("ip_dst").isNotNull())


def link_throughput_windows(captures: DataFrame, width_ns: int = THROUGHPUT_WINDOW_NS) -> DataFrame:
    """Bytes and bytes per second on each link (MAC pair carrying one IP pair) per tumbling window."""
    w = _ip_captures(_timed(captures)).withColumn("start_ns", window_start("ts_ns", width_ns))
    agg = w.groupBy(*LINK_KEY, "start_ns").agg(_bytes().alias("total_bytes"))
    return agg.select(
        *LINK_KEY,
        "start_ns",
        (F.col("start_ns") + F.lit(width_ns)).alias("end_ns"),
        "total_bytes",
        _rate("total_bytes", width_ns).alias("bytes_per_s"),
    )


def capture_rate_windows(captures: DataFrame, width_ns: int = MINUTE_NS) -> DataFrame:
    """Captures and bytes per minute of capture time and protocol stack."""
    w = _timed(captures).withColumn("minute_start_ns", window_start("ts_ns", width_ns))
    return w.groupBy("minute_start_ns", "protocols").agg(F.count(F.lit(1)).alias("captures"), _bytes().alias("total_bytes"))


def link_throughput_span(captures: DataFrame, start_ns: int, end_ns: int) -> DataFrame:
    """Bytes and bytes per second on each link over one open interval."""
    agg = _ip_captures(in_open_span(captures, start_ns, end_ns)).groupBy(*LINK_KEY).agg(_bytes().alias("total_bytes"))
    return agg.select(
        *LINK_KEY,
        F.lit(start_ns).cast("bigint").alias("start_ns"),
        F.lit(end_ns).cast("bigint").alias("end_ns"),
        "total_bytes",
        _rate("total_bytes", end_ns - start_ns).alias("bytes_per_s"),
    )


def port_first_last_seen(captures: DataFrame) -> DataFrame:
    """First and last capture time, capture count and bytes per sending MAC."""
    return _timed(captures).groupBy("eth_src").agg(
        F.min("ts_ns").alias("first_ns"),
        F.max("ts_ns").alias("last_ns"),
        F.count(F.lit(1)).alias("captures"),
        _bytes().alias("total_bytes"),
    )


def port_totals(captures: DataFrame) -> DataFrame:
    """Bytes and captures per sending MAC over the whole input."""
    return _timed(captures).groupBy("eth_src").agg(
        _bytes().alias("total_bytes"), F.count(F.lit(1)).alias("captures")
    )


def rank_top(totals: DataFrame, n: int) -> DataFrame:
    """The ``n`` MACs with the most bytes, ties by MAC, ranked from 1 (a top-k, not a full sort)."""
    top = totals.orderBy(F.col("total_bytes").desc(), F.col("eth_src").asc()).limit(n)
    w = Window.orderBy(F.col("total_bytes").desc(), F.col("eth_src").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "eth_src", "total_bytes", "captures"
    )


def top_talker_ports(captures: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` MACs that sent the most bytes."""
    return rank_top(port_totals(captures), n)


def busiest_links_per_hour(captures: DataFrame, n: int = 3) -> DataFrame:
    """Per UTC hour, the ``n`` links that carried the most bytes.

    Ranking runs over one pre-aggregated row per (hour, link), so each hour's
    window holds the network's links, not its captures.
    """
    hourly = (
        _ip_captures(_timed(captures))
        .withColumn("hour_start_ns", window_start("ts_ns", HOUR_NS))
        .groupBy("hour_start_ns", *LINK_KEY)
        .agg(_bytes().alias("total_bytes"))
    )
    w = Window.partitionBy("hour_start_ns").orderBy(F.col("total_bytes").desc(), *[F.col(c).asc() for c in LINK_KEY])
    ranked = hourly.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select("hour_start_ns", "rank", *LINK_KEY, "total_bytes")


def throughput_rollup(captures: DataFrame) -> DataFrame:
    """Bytes and captures per MAC by minute, with hour and whole-input subtotals (a rollup)."""
    t = _timed(captures).select(
        "eth_src",
        "length",
        window_start("ts_ns", HOUR_NS).alias("hour_start_ns"),
        window_start("ts_ns", MINUTE_NS).alias("minute_start_ns"),
    )
    rolled = t.rollup("eth_src", "hour_start_ns", "minute_start_ns").agg(
        F.count(F.lit(1)).alias("captures"), _bytes().alias("total_bytes"), F.grouping("eth_src").alias("_g")
    )
    return rolled.where(F.col("_g") == 0).select("eth_src", "hour_start_ns", "minute_start_ns", "captures", "total_bytes")


def protocol_mix_per_port(captures: DataFrame) -> DataFrame:
    """Each MAC's captures and bytes per protocol stack, with the stack's share of the MAC's bytes."""
    per = _timed(captures).groupBy("eth_src", "protocols").agg(
        F.count(F.lit(1)).alias("captures"), _bytes().alias("total_bytes")
    )
    totals = per.groupBy("eth_src").agg(F.sum("total_bytes").alias("_all"))
    return per.join(totals, "eth_src").select(
        "eth_src",
        "protocols",
        "captures",
        "total_bytes",
        F.when(F.col("_all") != 0, F.col("total_bytes") / F.col("_all")).cast("double").alias("share"),
    )


def is_unicast_dst() -> F.Column:
    """Destination MAC is neither broadcast nor IPv4 multicast."""
    return (F.col("eth_dst") != F.lit(BROADCAST_MAC)) & ~F.col("eth_dst").startswith(IPV4_MULTICAST_MAC_PREFIX)


def observed_links(captures: DataFrame) -> DataFrame:
    """Unicast MAC links with captures, bytes, distinct IP pairs and first and last sighting."""
    return (
        _timed(captures)
        .where(is_unicast_dst())
        .groupBy("eth_src", "eth_dst")
        .agg(
            F.count(F.lit(1)).alias("captures"),
            _bytes().alias("total_bytes"),
            F.count_distinct("ip_src", "ip_dst").alias("ip_pairs"),
            F.min("ts_ns").alias("first_ns"),
            F.max("ts_ns").alias("last_ns"),
        )
    )


def link_capacities(inventory: DataFrame) -> DataFrame:
    """Usable capacity per direction (eth_src, eth_dst) from an inventory of links; a pair's latest usable entry counts."""
    a, b = F.lower("mac_a"), F.lower("mac_b")
    latest = (
        inventory.where("mac_a is not null and mac_b is not null and capacity_bps > 0")
        .groupBy(F.least(a, b).alias("low"), F.greatest(a, b).alias("high"))
        .agg(F.max(F.struct("link_id", "capacity_bps"))["capacity_bps"].alias("capacity_bps"))
    )
    back = latest.where("low != high").select("high", "low", "capacity_bps")
    return latest.union(back).toDF("eth_src", "eth_dst", "capacity_bps")


def link_utilization(captures: DataFrame, inventory: DataFrame, width_ns: int = THROUGHPUT_WINDOW_NS) -> DataFrame:
    """Throughput of each link and window as a share of the link's capacity, NULL where that is unknown.

    A packet is captured at both ends of a link, so half of the captured bytes count.
    """
    unicast = (F.col("eth_dst") != "ff:ff:ff:ff:ff:ff") & ~F.col("eth_dst").startswith("01:00:5e:")
    windows = _timed(captures).where(unicast).withColumn("start_ns", window_start("ts_ns", width_ns))
    used = windows.groupBy("eth_src", "eth_dst", "start_ns").agg(_bytes().alias("total_bytes"))
    bits = F.col("total_bytes") / 2 * 8 / (width_ns / 1e9)
    return used.join(broadcast_if_small(link_capacities(inventory)), ["eth_src", "eth_dst"], "left").select(
        "eth_src",
        "eth_dst",
        "start_ns",
        (F.col("start_ns") + F.lit(width_ns)).alias("end_ns"),
        "total_bytes",
        bits.alias("bits_per_s"),
        "capacity_bps",
        (bits / F.col("capacity_bps")).alias("utilization"),
    )
