"""Jitter: signed differences between consecutive measured delays of a flow.

Delays are numbered per flow in send order. Disjoint pairs ``(1,2), (3,4), ...``
give the stored jitter series; adjacent pairs give every difference. Numbering
uses ``running_number``, so a flow with most of the traffic is still sorted in
bounded pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netgauge.functions.timebins import floor_div
from netgauge.operators.ordering import running_number
from netgauge.schema import NS_PER_SECOND

FLOW = ["ip_src", "ip_dst"]
# Stored rows are sorted per flow in pieces of this many consecutive ids.
ID_BUCKET = 100_000


def numbered_delays(delays: DataFrame) -> DataFrame:
    """Measured delays numbered ``seq`` = 1, 2, ... per flow by ``(sent_ns, ip_id, tcp_seq)``, with ``prev_delay_ns``."""
    measured = delays.where(F.col("delay_ns").isNotNull()).select(*FLOW, "sent_ns", "ip_id", "tcp_seq", "delay_ns")
    return running_number(
        measured, FLOW, ["sent_ns", "ip_id", "tcp_seq"], floor_div("sent_ns", 60 * NS_PER_SECOND), ["delay_ns"]
    )


def jitter_pairs(delays: DataFrame) -> DataFrame:
    """Disjoint pairs: each even ``seq`` whose delay is above 0 gives ``delay[seq] - delay[seq-1]``."""
    n = numbered_delays(delays)
    kept = n.where((F.col("seq") % 2 == 0) & (F.col("delay_ns") > 0))
    return kept.select(*FLOW, "seq", (F.col("delay_ns") - F.col("prev_delay_ns")).alias("jitter_ns"))


def jitter_adjacent(delays: DataFrame) -> DataFrame:
    """Every ``seq >= 2`` gives ``delay[seq] - delay[seq-1]``, whatever the signs."""
    n = numbered_delays(delays)
    return n.where(F.col("seq") >= 2).select(*FLOW, "seq", (F.col("delay_ns") - F.col("prev_delay_ns")).alias("jitter_ns"))


def jitter_cursors(stored_delays: DataFrame, stored_jitter: DataFrame) -> DataFrame:
    """Per flow, the largest stored ``handle_id`` that is one of its delay ids (flows without one are absent)."""
    ids = stored_delays.select(F.col("id"), F.col("star_port").alias("ip_src"), F.col("end_port").alias("ip_dst"))
    handled = stored_jitter.select(F.col("handle_id").alias("id")).distinct()
    return ids.join(handled, "id").groupBy(*FLOW).agg(F.max("id").alias("cursor"))


def stored_jitter_resume(stored_delays: DataFrame, stored_jitter: DataFrame) -> DataFrame:
    """New disjoint-pair jitter over the stored delays past each flow's stored cursor.

    Rows with an id above the cursor are paired in id order, ``(1,2), (3,4)``; a
    pair whose later delay is above 0 gives ``jitter_ns`` with the later id as
    ``handle_id``. An unpaired last row waits for the next run.
    """
    d = stored_delays.select(
        F.col("id").cast("bigint").alias("id"),
        F.col("star_port").alias("ip_src"),
        F.col("end_port").alias("ip_dst"),
        F.col("delay").cast("bigint").alias("delay_ns"),
    )
    pending = d.join(jitter_cursors(stored_delays, stored_jitter), FLOW, "left").where(
        F.col("id") > F.coalesce(F.col("cursor"), F.lit(0))
    )
    n = running_number(pending.drop("cursor"), FLOW, ["id"], floor_div("id", ID_BUCKET), ["delay_ns"])
    kept = n.where((F.col("seq") % 2 == 0) & (F.col("delay_ns") > 0))
    return kept.select(
        *FLOW, F.col("id").alias("handle_id"), (F.col("delay_ns") - F.col("prev_delay_ns")).alias("jitter_ns")
    )


def latest_stored_jitter(stored_jitter: DataFrame) -> DataFrame:
    """The stored jitter row with the largest id (the resume cursor's row)."""
    return stored_jitter.orderBy(F.col("id").desc()).limit(1).select(
        F.col("id").cast("bigint").alias("id"),
        F.col("jitter").cast("bigint").alias("jitter"),
        F.col("handle_id").cast("bigint").alias("handle_id"),
        "create_at",
    )
