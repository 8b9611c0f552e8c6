"""Packet loss per flow and window, with the receive window moved by the measured delay.

For a window ``[s, s + w)`` the sent data captures are counted in the window
and the received ones in ``[s + T, s + w + T)``, where ``T`` (the shift) is a
measured delay. The rate ``(sent - received) / sent`` compares counts, not
identities, so it can be negative; it is not clamped.

The shifted count is a range join, which Catalyst has no strategy for. Each
window's receive range overlaps at most two epoch-aligned buckets of width
``w``, so the window side is exploded into those buckets and equi-joined to the
received captures on ``(flow, bucket)``, with the exact range as a residual
filter. That holds for any shift, however large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netgauge.functions.timebins import window_start
from netgauge.operators.joins import attach_flows
from netgauge.schema import DATA_STACK, LOSS_WINDOW_NS

FLOW = ["ip_src", "ip_dst"]
LOSS_COLUMNS = ("ip_src", "ip_dst", "start_ns", "end_ns", "shift_ns", "sent", "received", "loss_rate")


def flow_data_captures(captures: DataFrame, flows: DataFrame) -> DataFrame:
    """Data captures of catalogued flows with usable time, flagged sent and/or received."""
    data = captures.where((F.col("protocols") == DATA_STACK) & F.col("ts_ns").isNotNull()).select(
        "ip_src", "ip_dst", "eth_src", "eth_dst", "ts_ns"
    )
    return attach_flows(data, flows).select(*FLOW, "ts_ns", "is_sent", "is_received")


def sent_windows(data: DataFrame, width_ns: int = LOSS_WINDOW_NS) -> DataFrame:
    """Sent data captures per flow and window; windows with nothing sent give no row."""
    return (
        data.where(F.col("is_sent"))
        .withColumn("start_ns", window_start("ts_ns", width_ns))
        .groupBy(*FLOW, "start_ns")
        .agg(F.count(F.lit(1)).alias("sent"))
    )


def window_shifts(delays: DataFrame, width_ns: int = LOSS_WINDOW_NS) -> DataFrame:
    """Per flow and window, the delay of the first measured probe sent in it (ties by ``ip_id``, ``tcp_seq``)."""
    return (
        delays.where(F.col("delay_ns").isNotNull())
        .withColumn("start_ns", window_start("sent_ns", width_ns))
        .groupBy(*FLOW, "start_ns")
        .agg(F.min_by("delay_ns", F.struct("sent_ns", "ip_id", "tcp_seq")).alias("shift_ns"))
    )


def shifted_loss(data: DataFrame, windows: DataFrame, width_ns: int = LOSS_WINDOW_NS) -> DataFrame:
    """Loss for ``windows`` (flow, ``start_ns``, ``sent``, ``shift_ns``) against the received data captures."""
    lo = F.col("start_ns") + F.col("shift_ns")
    candidates = windows.select(
        *FLOW,
        "start_ns",
        lo.alias("_lo"),
        F.explode(
            F.sequence(window_start(lo, width_ns), window_start(lo + F.lit(width_ns - 1), width_ns), F.lit(width_ns))
        ).alias("_bucket"),
    )
    received = data.where(F.col("is_received")).select(
        *FLOW, "ts_ns", window_start("ts_ns", width_ns).alias("_bucket")
    )
    counted = (
        candidates.join(received, [*FLOW, "_bucket"])
        .where((F.col("ts_ns") >= F.col("_lo")) & (F.col("ts_ns") < F.col("_lo") + F.lit(width_ns)))
        .groupBy(*FLOW, "start_ns")
        .agg(F.count(F.lit(1)).alias("received"))
    )
    out = windows.join(counted, [*FLOW, "start_ns"], "left")
    received_n = F.coalesce(F.col("received"), F.lit(0)).cast("bigint")
    return out.select(
        *FLOW,
        "start_ns",
        (F.col("start_ns") + F.lit(width_ns)).alias("end_ns"),
        F.col("shift_ns").cast("bigint").alias("shift_ns"),
        F.col("sent").cast("bigint").alias("sent"),
        received_n.alias("received"),
        ((F.col("sent") - received_n) / F.col("sent")).cast("double").alias("loss_rate"),
    )


def packet_loss_windows(
    captures: DataFrame, flows: DataFrame, delays: DataFrame, width_ns: int = LOSS_WINDOW_NS
) -> DataFrame:
    """Loss per flow and window, each window shifted by its own first measured probe delay (else 0)."""
    return data_loss_windows(flow_data_captures(captures, flows), delays, width_ns)


def data_loss_windows(data: DataFrame, delays: DataFrame, width_ns: int = LOSS_WINDOW_NS) -> DataFrame:
    """``packet_loss_windows`` from the flows' data captures; they are read twice, so a large input is best stored first."""
    windows = sent_windows(data, width_ns).join(window_shifts(delays, width_ns), [*FLOW, "start_ns"], "left")
    windows = windows.withColumn("shift_ns", F.coalesce(F.col("shift_ns"), F.lit(0)))
    return shifted_loss(data, windows, width_ns)


def packet_loss_flow_shift(
    captures: DataFrame, flows: DataFrame, flow_shift: DataFrame, width_ns: int = LOSS_WINDOW_NS
) -> DataFrame:
    """Loss per flow and window with one shift per flow (``ip_src, ip_dst, delay_ns``; NULL or absent is 0)."""
    data = flow_data_captures(captures, flows)
    shift = flow_shift.select(*FLOW, F.col("delay_ns").alias("shift_ns"))
    windows = sent_windows(data, width_ns).join(shift, FLOW, "left")
    windows = windows.withColumn("shift_ns", F.coalesce(F.col("shift_ns"), F.lit(0)))
    return shifted_loss(data, windows, width_ns)


def unshifted_counts(data: DataFrame, period_ns: int) -> DataFrame:
    """Sent and received data captures per flow and epoch-aligned period, without a shift."""
    return (
        data.withColumn("period_ns", window_start("ts_ns", period_ns))
        .groupBy(*FLOW, "period_ns")
        .agg(
            F.count_if(F.col("is_sent")).alias("data_sent"),
            F.count_if(F.col("is_received")).alias("data_received"),
        )
    )
