"""OSPF route convergence: from the first database description to the last acknowledgment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netgauge.operators.ordering import gap_sessions
from netgauge.schema import (
    BROADCAST_MAC,
    IPV4_MULTICAST_MAC_PREFIX,
    NS_PER_SECOND,
    OSPF_DATABASE_DESCRIPTION,
    OSPF_LINK_STATE_ACK,
    OSPF_STACK,
)


def ospf_captures(captures: DataFrame) -> DataFrame:
    """OSPF captures with a usable time."""
    return captures.where((F.col("protocols") == OSPF_STACK) & F.col("ts_ns").isNotNull())


def _bounds():
    return (
        F.min(F.when(F.col("ospf_type") == OSPF_DATABASE_DESCRIPTION, F.col("ts_ns"))).alias("start_ns"),
        F.max(F.when(F.col("ospf_type") == OSPF_LINK_STATE_ACK, F.col("ts_ns"))).alias("end_ns"),
    )


def route_convergence(captures: DataFrame) -> DataFrame:
    """One figure over the whole input; no row unless both message types occur."""
    agg = ospf_captures(captures).agg(*_bounds())
    return agg.where(F.col("start_ns").isNotNull() & F.col("end_ns").isNotNull()).select(
        "start_ns", "end_ns", (F.col("end_ns") - F.col("start_ns")).alias("convergence_ns")
    )


def convergence_episodes(captures: DataFrame, quiet_ns: int = 60 * NS_PER_SECOND) -> DataFrame:
    """Convergence per burst of link-state activity (types 2 to 5), bursts split by ``quiet_ns`` of silence."""
    lsa = ospf_captures(captures).where(F.col("ospf_type").between(2, 5)).select("ts_ns", "ospf_type")
    bursts = gap_sessions(lsa, [], "ts_ns", quiet_ns, out_col="first_ns")
    agg = bursts.groupBy("first_ns").agg(
        F.max("ts_ns").alias("last_ns"), *_bounds(), F.count(F.lit(1)).alias("messages")
    )
    return agg.where(F.col("start_ns").isNotNull() & F.col("end_ns").isNotNull()).select(
        "first_ns",
        "last_ns",
        "start_ns",
        "end_ns",
        (F.col("end_ns") - F.col("start_ns")).alias("convergence_ns"),
        "messages",
    )


def ospf_message_counts(captures: DataFrame) -> DataFrame:
    """OSPF messages per sending interface and type, with first and last sighting."""
    return ospf_captures(captures).groupBy("eth_src", "ospf_type").agg(
        F.count(F.lit(1)).alias("captures"), F.min("ts_ns").alias("first_ns"), F.max("ts_ns").alias("last_ns")
    )


def ospf_adjacencies(captures: DataFrame) -> DataFrame:
    """Router interface pairs that exchange unicast OSPF messages (database exchange and flooding).

    Hellos and most flooding go to multicast addresses; the unicast messages
    between two interfaces show an adjacency being formed or kept. One row per
    unordered MAC pair with message counts per type and first and last sighting.
    """
    unicast = ospf_captures(captures).where(
        (F.col("eth_dst") != F.lit(BROADCAST_MAC)) & ~F.col("eth_dst").startswith(IPV4_MULTICAST_MAC_PREFIX)
    )
    pairs = unicast.select(
        F.least("eth_src", "eth_dst").alias("mac_a"), F.greatest("eth_src", "eth_dst").alias("mac_b"), "ospf_type", "ts_ns"
    )
    per_type = {2: "database_descriptions", 3: "link_state_requests", 4: "link_state_updates", 5: "link_state_acks"}
    return pairs.groupBy("mac_a", "mac_b").agg(
        F.count(F.lit(1)).alias("messages"),
        *[F.count_if(F.col("ospf_type") == t).alias(name) for t, name in per_type.items()],
        F.min("ts_ns").alias("first_ns"),
        F.max("ts_ns").alias("last_ns"),
    )
