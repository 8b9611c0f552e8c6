"""Network segments: connected components of the who-talks-to-whom MAC graph.

The graph is the distinct MAC pairs, so its size follows the network rather than
the traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netgauge.operators.components import connected_components
from netgauge.operators.throughput import is_unicast_dst


def mac_links(captures: DataFrame) -> DataFrame:
    """Distinct MAC pairs (a, b) of unicast captures, and every other sender paired with itself."""
    receiver = F.when(is_unicast_dst(), F.col("eth_dst"))
    pairs = captures.select(F.col("eth_src").alias("a"), F.coalesce(receiver, "eth_src").alias("b"))
    return pairs.where("a is not null").distinct()


def topology_segments(captures: DataFrame) -> DataFrame:
    """Each MAC with its segment (smallest MAC connected to it) and the segment's size."""
    roots = connected_components(mac_links(captures), "a", "b")
    sizes = roots.groupBy("root").agg(F.count(F.lit(1)).alias("segment_size"))
    return roots.join(sizes, "root").select(F.col("node").alias("mac"), F.col("root").alias("segment"), "segment_size")
