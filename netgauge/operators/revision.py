"""What late captures change: packets that grow or merge, and the windows that rest on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netgauge.functions.timebins import window_start
from netgauge.operators.loss import FLOW, shifted_loss
from netgauge.operators.ordering import null_safe_key
from netgauge.schema import DEFAULT_PACKET_GAP_NS, LOSS_WINDOW_NS

KEY = ["ip_src", "ip_dst", "ip_id", "tcp_seq"]
SPAN = ["first_ns", "last_ns", "sent_ns", "received_ns"]


def touched_packets(stored: DataFrame, late: DataFrame) -> DataFrame:
    """Stored packets whose key a late packet shares."""
    keys = late.select(null_safe_key(KEY).alias("_key")).distinct()
    return stored.withColumn("_key", null_safe_key(KEY)).join(keys, "_key", "left_semi").select(*KEY, *SPAN)


def merged_packets(packets: DataFrame, gap_ns: int = DEFAULT_PACKET_GAP_NS) -> DataFrame:
    """Packets of the same key joined wherever at most ``gap_ns`` lies between them.

    First, last, send and receive time of a joined packet follow from its
    parts, so captures are not read again. The window orders packets, which lie
    more than a gap apart, not captures.
    """
    keyed = packets.select(null_safe_key(KEY).alias("_key"), *SPAN)
    order = Window.partitionBy("_key").orderBy("first_ns", "last_ns")
    before = F.max("last_ns").over(order.rowsBetween(Window.unboundedPreceding, -1))
    start = F.when(F.col("first_ns") - before <= gap_ns, None).otherwise(F.col("first_ns"))
    run = F.last("_start", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    joined = keyed.withColumn("_start", start).withColumn("_run", run).groupBy("_key", "_run").agg(
        F.min("first_ns").alias("first_ns"), F.max("last_ns").alias("last_ns"),
        F.min("sent_ns").alias("sent_ns"), F.max("received_ns").alias("received_ns"),
    )
    return joined.select("_key.*", *SPAN)


def outdated_loss_windows(
    stored: DataFrame, late_data: DataFrame, changed_packets: DataFrame, width_ns: int = LOSS_WINDOW_NS
) -> DataFrame:
    """The flows and windows (``start_ns``) whose loss late captures can change.

    These are windows with late sent data, those whose shifted range holds late
    received data, and those in which a changed probe packet was sent.
    """
    sent = late_data.where("is_sent").select(*FLOW, window_start("ts_ns", width_ns).alias("start_ns"))
    answered = shifted_loss(late_data, stored.select(*FLOW, "start_ns", "shift_ns", "sent"), width_ns).where("received > 0")
    probed = changed_packets.where("sent_ns IS NOT NULL").select(*FLOW, window_start("sent_ns", width_ns).alias("start_ns"))
    return sent.union(answered.select(*FLOW, "start_ns")).union(probed).distinct()


def differing_rows(now: DataFrame, before: DataFrame, key: Sequence[str], figure: str) -> DataFrame:
    """Rows of ``now`` that ``before`` lacks or states otherwise, with the earlier ``figure`` as ``old_value``."""
    earlier = before.select(null_safe_key(key).alias("_key"), F.struct(*now.columns).alias("_row"))
    joined = now.withColumn("_key", null_safe_key(key)).join(earlier, "_key", "left")
    same = F.struct(*now.columns).eqNullSafe(F.col("_row"))
    return joined.where(~same).select(*now.columns, F.col("_row")[figure].alias("old_value"))
