"""A running health summary of every catalogued flow, which late captures revise.

Captures are kept by hour. A trigger rebuilds packets and hourly figures from
the earliest packet that its new captures belong to, and leaves earlier hours as
they are. Hourly figures then add up to one line per flow: counts and sums
directly, jitter with the one difference between neighbouring hours, and the
median from a histogram that names the few delays to be ranked.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netgauge.functions.timebins import floor_div, window_start
from netgauge.operators.delay import packet_spans
from netgauge.operators.ingest import type_captures
from netgauge.operators.joins import attach_flows
from netgauge.operators.ordering import running_number
from netgauge.operators.quantiles import log_bucket, percentiles_of_counts, rank_buckets
from netgauge.operators.reports import health_lines
from netgauge.schema import DATA_STACK, DEFAULT_PACKET_GAP_NS, NS_PER_SECOND, PROBE_STACK
from netgauge.sinks.hourly import HourlyTables, Piece

HOUR_NS = 3600 * NS_PER_SECOND
FLOW = ["ip_src", "ip_dst"]
CAPTURES = (
    "doc_id string, ip_src string, ip_dst string, protocols string, ip_id string, tcp_seq long, ts_ns long, length long, "
    "is_sent boolean, is_received boolean"
)
PACKETS = "ip_src string, ip_dst string, ip_id string, tcp_seq long, first_ns long, last_ns long, sent_ns long, received_ns long"
FIGURES = (
    "ip_src string, ip_dst string, probes long, received long, jitter_sum long, first_delay long, last_delay long, "
    "data_sent long, data_received long, sent_bytes long"
)
DELAYS = "ip_src string, ip_dst string, bucket long, value long, rows long"
HISTOGRAM = "ip_src string, ip_dst string, bucket long, rows long"
MEDIAN = {"p50_delay_ns": "0.5"}


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def flow_captures(raw: DataFrame, flows: DataFrame) -> DataFrame:
    """The captures that a flow's health rests on: its probes, its received data and all it sent."""
    typed = attach_flows(type_captures(raw).where(F.col("ts_ns").isNotNull()), flows)
    used = (F.col("protocols") == PROBE_STACK) | F.col("is_sent") | ((F.col("protocols") == DATA_STACK) & F.col("is_received"))
    return typed.where(used).select(*_names(CAPTURES), window_start("ts_ns", HOUR_NS).alias("hour_ns"))


def hourly_figures(delays: DataFrame, captures: DataFrame) -> DataFrame:
    """Per flow and hour: probes, answers, jitter within the hour, first and last delay, data counts and bytes sent."""
    order = ["sent_ns", "ip_id", "tcp_seq"]
    hour = window_start("sent_ns", HOUR_NS)
    measured = delays.where("delay_ns IS NOT NULL")
    numbered = running_number(measured, FLOW, order, floor_div("sent_ns", 60 * NS_PER_SECOND), ["delay_ns", "sent_ns"])
    same_hour = window_start("prev_sent_ns", HOUR_NS) == hour
    jitter = numbered.groupBy(*FLOW, hour.alias("hour_ns")).agg(
        F.sum(F.when(same_hour, F.abs(F.col("delay_ns") - F.col("prev_delay_ns")))).alias("jitter_sum"),
        F.min_by("delay_ns", F.struct(*order)).alias("first_delay"), F.max_by("delay_ns", F.struct(*order)).alias("last_delay"),
    )
    probes = delays.groupBy(*FLOW, hour.alias("hour_ns")).agg(F.count("*").alias("probes"), F.count("delay_ns").alias("received"))
    is_data = F.col("protocols") == DATA_STACK
    traffic = captures.groupBy(*FLOW, "hour_ns").agg(
        F.count_if(is_data & F.col("is_sent")).alias("data_sent"), F.count_if(is_data & F.col("is_received")).alias("data_received"),
        F.sum(F.when(F.col("is_sent"), F.col("length"))).alias("sent_bytes"),
    )
    key = [*FLOW, "hour_ns"]
    return traffic.join(probes, key, "full").join(jitter, key, "full").select(*_names(FIGURES), "hour_ns")


def flow_lines(flows: DataFrame, figures: DataFrame, histogram: DataFrame, delays: DataFrame) -> DataFrame:
    """One health line per flow from its hourly figures."""
    hours = Window.partitionBy(*FLOW).orderBy("hour_ns").rowsBetween(Window.unboundedPreceding, -1)
    between = F.abs(F.col("first_delay") - F.last("last_delay", ignorenulls=True).over(hours))
    sums = figures.withColumn("between", between).groupBy(*FLOW).agg(
        *[F.sum(c).alias(c) for c in ("probes", "received", "data_sent", "data_received", "sent_bytes")],
        (F.coalesce(F.sum("jitter_sum"), F.lit(0)) + F.coalesce(F.sum("between"), F.lit(0))).alias("jitter"),
    )
    pairs = F.col("received") - 1
    sums = sums.withColumn("mean_abs_jitter_ns", F.when(pairs > 0, F.col("jitter") / pairs).cast("double")).drop("jitter")
    ranks = rank_buckets(histogram.groupBy(*FLOW, "bucket").agg(F.sum("rows").alias("rows")), FLOW, MEDIAN)
    # Delays are stored sorted by bucket, so the scan skips all but the medians' own.
    wanted = [row.bucket for row in ranks.select("bucket").distinct().collect()]
    counts = delays.where(F.col("bucket").isin(wanted)).groupBy(*FLOW, "bucket", "value").agg(F.sum("rows").alias("rows"))
    return health_lines(flows, sums, percentiles_of_counts(counts, ranks, FLOW, MEDIAN).drop("n"))


def _captures_folder(root: str) -> str:
    return os.path.join(root, "captures")


def _revise(tables: HourlyTables, batch_id: int, pieces: dict[int, Piece], starts: dict[int, int], gap_ns: int) -> dict[int, Piece]:
    """Rebuild every hour that new captures can change; ``starts`` has the first of them in each hour."""
    spark, first_new = tables.spark, min(starts.values())
    reaching = {h: p for h, p in pieces.items() if h <= first_new and p.reach_ns >= first_new - gap_ns}
    joined = tables.read("packets", PACKETS, reaching).where(F.col("last_ns") >= first_new - gap_ns).agg(F.min("first_ns")).first()[0]
    start = min(first_new, joined or first_new)
    start -= start % HOUR_NS
    # Packets from before that reach into these hours stay as they are, but their captures must not start new ones.
    earlier = {h: p for h, p in pieces.items() if h < start and p.reach_ns >= start - gap_ns}
    crossing = tables.read("packets", PACKETS, earlier).where(F.col("last_ns") >= start - gap_ns)
    read_from = crossing.agg(F.min("first_ns")).first()[0] or start

    hours = sorted(pieces.keys() | starts.keys())
    folders = [os.path.join(_captures_folder(tables.root), f"hour_ns={h}") for h in hours if h + HOUR_NS > read_from]
    stored = spark.read.schema(CAPTURES + ", hour_ns long").option("basePath", _captures_folder(tables.root)).parquet(*folders)
    captures = stored.where(F.col("ts_ns") >= read_from).dropDuplicates(["doc_id"]).persist()
    name = tables.new_piece(batch_id)
    try:
        packets = packet_spans(captures.where(F.col("protocols") == PROBE_STACK), gap_ns).where(F.col("first_ns") >= start)
        tables.write("packets", name, packets.select(*_names(PACKETS), window_start("first_ns", HOUR_NS).alias("hour_ns")))
        revised = {h: Piece(name, h) for h in hours if h >= start}
        packets = tables.read("packets", PACKETS, revised)
        for row in packets.groupBy("hour_ns").agg(F.max("last_ns").alias("reach_ns")).collect():
            revised[row.hour_ns] = Piece(name, row.reach_ns)

        sent = packets.unionByName(crossing).where(F.col("sent_ns") >= start)
        delays = sent.withColumn("delay_ns", F.col("received_ns") - F.col("sent_ns"))
        tables.write("figures", name, hourly_figures(delays, captures.where(F.col("hour_ns") >= start)))
    finally:
        captures.unpersist()
    measured = delays.where("delay_ns IS NOT NULL").select(
        *FLOW, window_start("sent_ns", HOUR_NS).alias("hour_ns"), log_bucket(F.col("delay_ns")).alias("bucket"), F.col("delay_ns").alias("value")
    )
    counts = measured.groupBy(*FLOW, "hour_ns", "bucket", "value").agg(F.count("*").alias("rows"))
    tables.write("delays", name, counts.sortWithinPartitions("hour_ns", "bucket"))
    histogram = tables.read("delays", DELAYS, revised).groupBy(*FLOW, "hour_ns", "bucket").agg(F.sum("rows").alias("rows"))
    tables.write("histogram", name, histogram)
    return {h: p for h, p in pieces.items() if h < start} | revised


def read_flow_health(spark: SparkSession, root: str) -> DataFrame | None:
    """The current health lines that ``health_writer`` keeps under ``root``, one per flow."""
    return HourlyTables(spark, root).result()


def health_writer(flows: DataFrame, root: str, gap_ns: int = DEFAULT_PACKET_GAP_NS):
    """A ``foreachBatch`` function that keeps the health of ``flows`` current under ``root``.

    ``root`` belongs to one checkpoint. After each trigger ``read_flow_health``
    gives what the batch summary gives over all captures read so far. A capture
    may arrive late by any time: the hours from its packet on are revised. The
    work of a trigger grows with the lateness of its captures, not with the
    history.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tables = HourlyTables(spark, root)
        if tables.record(batch_id) is not None:
            return
        pieces = tables.record(batch_id - 1) if batch_id else {}
        if pieces is None:
            raise RuntimeError(f"{root} has no record of the trigger before {batch_id}")
        new = flow_captures(batch, flows).persist()
        try:
            starts = {r.hour_ns: r.first for r in new.groupBy("hour_ns").agg(F.min("ts_ns").alias("first")).collect()}
            # Appending twice is harmless: captures are read once per document.
            new.write.mode("append").partitionBy("hour_ns").parquet(_captures_folder(root))
        finally:
            new.unpersist()
        if starts:
            pieces = _revise(tables, batch_id, pieces, starts, gap_ns)
        lines = flow_lines(
            flows, tables.read("figures", FIGURES, pieces), tables.read("histogram", HISTOGRAM, pieces), tables.read("delays", DELAYS, pieces)
        )
        tables.finish(batch_id, pieces, lines)

    return run
