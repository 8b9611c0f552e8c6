"""Joins against dimension tables, with a proven size bound before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) shipped to every task; about 100 bytes a row.
DEFAULT_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The bound is checked by counting at most ``max_rows + 1`` rows, so the check
    itself stays cheap. Beyond it, the planner's shuffle join (with AQE's skew
    handling) takes over.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def flow_endpoints(flows: DataFrame) -> DataFrame:
    """Flow catalog rows with the endpoint MACs lower-cased for exact matching."""
    return flows.select(
        "ip_src",
        "ip_dst",
        F.lower("src_mac").alias("src_mac"),
        F.lower("dst_mac").alias("dst_mac"),
    )


def attach_flows(captures: DataFrame, flows: DataFrame) -> DataFrame:
    """Captures of catalogued flows, with ``is_sent`` and ``is_received`` flags.

    A capture belongs to a flow when its IP pair equals the flow's. It is sent
    when ``eth_src`` is the flow's source MAC and received when ``eth_dst`` is
    its destination MAC; on a one-link path it is both.
    """
    fl = broadcast_if_small(flow_endpoints(flows))
    joined = captures.join(fl, ["ip_src", "ip_dst"])
    return joined.withColumn("is_sent", F.col("eth_src") == F.col("src_mac")).withColumn(
        "is_received", F.col("eth_dst") == F.col("dst_mac")
    )
