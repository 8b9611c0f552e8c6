"""What a disturbance did to the monitored flows: their traffic during it against the time before."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netgauge.functions.timebins import window_start
from netgauge.operators.joins import broadcast_if_small
from netgauge.schema import NS_PER_SECOND

FLOW = ["ip_src", "ip_dst"]
MINUTE_NS = 60 * NS_PER_SECOND
SUMS = ("sent", "received", "probes", "answers", "delay_ns")


def flow_events(delays: DataFrame, data: DataFrame) -> DataFrame:
    """Sent probe packets and flagged data captures as one table of counts, each row at its own time ``at_ns``."""
    zero = F.lit(0).cast("long")
    probes = delays.select(
        *FLOW, F.col("sent_ns").alias("at_ns"), zero.alias("sent"), zero.alias("received"), F.lit(1).cast("long").alias("probes"),
        F.col("delay_ns").isNotNull().cast("long").alias("answers"), F.coalesce("delay_ns", zero).alias("delay_ns"),
    )
    flags = [F.coalesce(F.col(c).cast("long"), zero) for c in ("is_sent", "is_received")]
    return probes.union(data.select(*FLOW, "ts_ns", *flags, zero, zero, zero))


def sums_per_span(events: DataFrame, spans: DataFrame) -> DataFrame:
    """The sums of ``events`` per flow in each of ``spans`` (``from_ns`` up to but not ``to_ns``, any other columns).

    Spans may overlap and have any length. Each is cut at full minutes: whole
    minutes take their sums from one row per flow and minute, and only the
    first and last minute are compared with single events.
    """
    minutes = F.sequence(window_start("from_ns", MINUTE_NS), window_start(F.col("to_ns") - 1, MINUTE_NS), F.lit(MINUTE_NS))
    cut = spans.where(F.col("from_ns") < F.col("to_ns")).withColumn("minute_ns", F.explode(minutes))
    whole = (F.col("minute_ns") >= F.col("from_ns")) & (F.col("minute_ns") + MINUTE_NS <= F.col("to_ns"))
    timed = events.withColumn("minute_ns", window_start("at_ns", MINUTE_NS))
    summed = timed.groupBy(*FLOW, "minute_ns").agg(*[F.sum(c).alias(c) for c in SUMS])
    columns = [*spans.columns, *FLOW, *SUMS]
    inner = summed.join(broadcast_if_small(cut.where(whole)), "minute_ns").select(*columns)
    edges = timed.join(broadcast_if_small(cut.where(~whole)), "minute_ns").where(
        (F.col("at_ns") >= F.col("from_ns")) & (F.col("at_ns") < F.col("to_ns"))
    )
    return inner.union(edges.select(*columns)).groupBy(*spans.columns, *FLOW).agg(*[F.sum(c).alias(c) for c in SUMS])


def convergence_impact(episodes: DataFrame, events: DataFrame, before_ns: int = 600 * NS_PER_SECOND) -> DataFrame:
    """Per burst of route convergence and flow with traffic in it: loss and delay during it and in ``before_ns`` before."""
    first, last = F.col("first_ns"), F.col("last_ns")
    spans = [
        episodes.select("first_ns", "last_ns", F.lit(during).alias("during"), start.alias("from_ns"), end.alias("to_ns"))
        for during, start, end in ((True, first, last + 1), (False, first - before_ns, first))
    ]
    sums = sums_per_span(events, reduce(DataFrame.union, spans))

    def total(column: str, during: bool):
        return F.coalesce(F.sum(F.when(F.col("during") == during, F.col(column))), F.lit(0))

    sides = {"before": False, "during": True}
    totals = sums.groupBy("first_ns", "last_ns", *FLOW).agg(*[total(c, d).alias(f"{c}_{side}") for side, d in sides.items() for c in SUMS])
    loss = {s: F.when(F.col(f"sent_{s}") > 0, (F.col(f"sent_{s}") - F.col(f"received_{s}")) / F.col(f"sent_{s}")) for s in sides}
    delay = {s: F.when(F.col(f"answers_{s}") > 0, F.col(f"delay_ns_{s}") / F.col(f"answers_{s}")) for s in sides}
    return totals.where("sent_during > 0 OR probes_during > 0").select(
        "first_ns", "last_ns", *FLOW, "sent_before", "sent_during",
        *[loss[s].alias(f"loss_{s}") for s in sides], *[delay[s].alias(f"mean_delay_{s}_ns") for s in sides],
    )
