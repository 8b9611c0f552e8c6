"""All service metrics of one time interval, read from the stored captures of that time alone."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netgauge.operators.delay import probe_delays
from netgauge.operators.jitter import jitter_adjacent
from netgauge.operators.joins import attach_flows, flow_endpoints
from netgauge.operators.loss import FLOW, flow_data_captures
from netgauge.operators.packets import probe_hop_count
from netgauge.operators.routing import route_convergence
from netgauge.plans.common import PROBE_DELAYS_SQL, flows, table_path
from netgauge.plans.storing import ingest_captures
from netgauge.schema import DATA_STACK, NS_PER_SECOND
from netgauge.session import materialize, new_work_dir
from netgauge.sinks.tables import Target
from netgauge.sources.captures import read_captures

# Ten minutes from 2026-03-02T02:00:00Z.
START_NS = 1772416800000000000
END_NS = 1772417400000000000


def interval_loss(
    spark: SparkSession, canonical: str, flows: DataFrame, inside: DataFrame, delays: DataFrame, start_ns: int, end_ns: int
) -> DataFrame:
    """Loss per flow with the interval as its only window, moved for received data by the first measured delay."""
    sent = flow_data_captures(inside, flows).where("is_sent").groupBy(*FLOW).agg(F.count("*").alias("sent"))
    first = F.min_by("delay_ns", F.struct("sent_ns", "ip_id", "tcp_seq"))
    shifts = delays.where("delay_ns IS NOT NULL").groupBy(*FLOW).agg(first.alias("shift_ns"))
    windows = materialize(sent.join(shifts, FLOW, "left").select(*FLOW, "sent", F.coalesce("shift_ns", F.lit(0)).alias("shift_ns")))
    low, high = windows.agg(F.min("shift_ns"), F.max("shift_ns")).first()
    data = read_captures(spark, canonical, start_ns + (low or 0), end_ns + (high or 0)).where(F.col("protocols") == DATA_STACK)
    at = F.col("ts_ns") - F.col("shift_ns")
    received = flow_data_captures(data, flows).where("is_received").join(windows, FLOW).where((at > start_ns) & (at < end_ns))
    counted = received.groupBy(*FLOW).agg(F.count("*").alias("received"))
    answered = F.coalesce("received", F.lit(0))
    return windows.join(counted, FLOW, "left").select(*FLOW, ((F.col("sent") - answered) / F.col("sent")).alias("value"))


def interval_metrics(spark: SparkSession, canonical: str, flows: DataFrame, start_ns: int, end_ns: int) -> DataFrame:
    """Delay, jitter, hops, throughput and loss per flow, and route convergence, strictly between two times.

    Only the days of the interval are read from the ``canonical`` capture table,
    and for loss those that the shifted interval touches. A metric with nothing
    to measure gives no row.
    """
    inside = materialize(read_captures(spark, canonical, start_ns, end_ns).drop("capture_date"))
    delays = materialize(probe_delays(inside, flows))

    def mean(rows: DataFrame, value) -> DataFrame:
        return rows.groupBy(*FLOW).agg(F.avg(value).alias("value"))

    seconds = (end_ns - start_ns) / NS_PER_SECOND
    volume = attach_flows(inside, flows).where("is_sent").groupBy(*FLOW).agg((F.coalesce(F.sum("length"), F.lit(0)) / seconds).alias("value"))
    metrics = {
        "delay": mean(delays, "delay_ns"),
        "jitter": mean(jitter_adjacent(delays), F.abs("jitter_ns")),
        "hops": mean(probe_hop_count(inside).join(flow_endpoints(flows).select(*FLOW), FLOW), "hops"),
        "throughput": volume,
        "loss": interval_loss(spark, canonical, flows, inside, delays, start_ns, end_ns),
        "convergence": route_convergence(inside).select(
            *[F.lit(None).cast("string").alias(c) for c in FLOW], F.col("convergence_ns").cast("double").alias("value")
        ),
    }
    return reduce(DataFrame.unionByName, [df.select(F.lit(m).alias("metric"), *FLOW, "value") for m, df in metrics.items()]).where("value IS NOT NULL")


def service_metrics_for_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """The service's metrics for ten minutes of the capture history."""
    work = new_work_dir(spark, "service")
    canonical = os.path.join(work, "captures")
    ingest_captures(spark, table_path(data_dir, "capture_log"), Target(canonical), Target(os.path.join(work, "quarantine")))
    return interval_metrics(spark, canonical, flows(spark, data_dir), START_NS, END_NS)


SERVICE_METRICS_FOR_SPAN_SQL = PROBE_DELAYS_SQL.replace("WHERE ts_ns IS NOT NULL)", f"WHERE ts_ns > {START_NS} AND ts_ns < {END_NS})", 1) + f""",
jitter AS (
  SELECT ip_src, ip_dst, delay_ns - lag(delay_ns) OVER (PARTITION BY ip_src, ip_dst ORDER BY sent_ns, ip_id, tcp_seq NULLS FIRST) AS j
  FROM delays WHERE delay_ns IS NOT NULL
),
hops AS (SELECT ip_src, ip_dst, count(*) // 2 AS h FROM flow_packets GROUP BY ip_src, ip_dst, protocols, ip_id, tcp_seq, packet_no),
sent AS (
  SELECT c.ip_src, c.ip_dst, coalesce(sum(length), 0) AS bytes, count(*) FILTER (WHERE protocols = 'eth:ethertype:ip:tcp:data') AS sent,
         coalesce((SELECT min_by(delay_ns, (sent_ns, ip_id, tcp_seq)) FROM delays d
                   WHERE d.ip_src = c.ip_src AND d.ip_dst = c.ip_dst AND delay_ns IS NOT NULL), 0) AS shift
  FROM captures c JOIN flow_catalog f ON c.ip_src = f.ip_src AND c.ip_dst = f.ip_dst AND c.eth_src = lower(f.src_mac) GROUP BY 1, 2
),
received AS (
  SELECT s.ip_src, s.ip_dst, count(*) AS n FROM sent s JOIN flow_catalog f ON s.ip_src = f.ip_src AND s.ip_dst = f.ip_dst
  JOIN all_captures a ON a.ip_src = s.ip_src AND a.ip_dst = s.ip_dst AND a.eth_dst = lower(f.dst_mac)
    AND a.protocols = 'eth:ethertype:ip:tcp:data' AND a.ts_ns > {START_NS} + s.shift AND a.ts_ns < {END_NS} + s.shift
  GROUP BY 1, 2
)
SELECT * FROM (
  SELECT 'delay' AS metric, ip_src, ip_dst, avg(delay_ns) AS value FROM delays GROUP BY 2, 3
  UNION ALL SELECT 'jitter', ip_src, ip_dst, avg(abs(j)) FROM jitter GROUP BY 2, 3
  UNION ALL SELECT 'hops', ip_src, ip_dst, avg(h) FROM hops GROUP BY 2, 3
  UNION ALL SELECT 'throughput', ip_src, ip_dst, bytes / {(END_NS - START_NS) // NS_PER_SECOND} FROM sent
  UNION ALL SELECT 'loss', ip_src, ip_dst, (sent - coalesce(n, 0)) / sent FROM sent LEFT JOIN received USING (ip_src, ip_dst) WHERE sent > 0
  UNION ALL SELECT 'convergence', NULL, NULL, max(ts_ns) FILTER (WHERE ospf_type = 5) - min(ts_ns) FILTER (WHERE ospf_type = 2)
  FROM captures WHERE protocols = 'eth:ethertype:ip:ospf'
) WHERE value IS NOT NULL
"""
