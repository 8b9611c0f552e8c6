"""Report jobs over flows and ports: delay summaries and percentiles, scorecards, inventories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netgauge.operators import delay as delay_ops
from netgauge.operators import jitter
from netgauge.operators import loss as loss_ops
from netgauge.operators import packets, reports
from netgauge.plans.common import (
    PROBE_DELAYS_SQL,
    PROBE_PACKETS_SQL,
    PROBES,
    PROBES_AND_DATA,
    TYPED_CAPTURES_SQL,
    captures,
    flows,
    table,
)
from netgauge.schema import PACKET_KEY
from netgauge.session import materialize


def _delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_ops.probe_delays(captures(spark, data_dir, PROBES, repeats=True), flows(spark, data_dir))


def flow_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe packets sent and answered per flow, with min, max and mean delay."""
    return reports.flow_delay_summary(_delays(spark, data_dir))


FLOW_DELAY_SUMMARY_SQL = PROBE_DELAYS_SQL + """
SELECT ip_src, ip_dst, count(*) AS packets, count(delay_ns) AS received, count(*) - count(delay_ns) AS unanswered,
       min(delay_ns) AS min_delay_ns, max(delay_ns) AS max_delay_ns, avg(delay_ns) AS mean_delay_ns
FROM delays GROUP BY ip_src, ip_dst
"""


def flow_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of delay per flow."""
    return reports.flow_delay_percentiles(materialize(_delays(spark, data_dir)))


_RANKED_DELAYS_SQL = PROBE_DELAYS_SQL + """,
ranked AS (
  SELECT ip_src, ip_dst, delay_ns, row_number() OVER (PARTITION BY ip_src, ip_dst ORDER BY delay_ns) AS r,
         count(*) OVER (PARTITION BY ip_src, ip_dst) AS n
  FROM delays WHERE delay_ns IS NOT NULL
)
"""

FLOW_DELAY_PERCENTILES_SQL = _RANKED_DELAYS_SQL + """
SELECT ip_src, ip_dst, max(n) AS n,
       max(CASE WHEN r = greatest(1, (n * 50 + 99) // 100) THEN delay_ns END) AS p50_ns,
       max(CASE WHEN r = greatest(1, (n * 90 + 99) // 100) THEN delay_ns END) AS p90_ns,
       max(CASE WHEN r = greatest(1, (n * 99 + 99) // 100) THEN delay_ns END) AS p99_ns
FROM ranked GROUP BY ip_src, ip_dst
"""


def flow_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delay per flow."""
    return reports.flow_delay_quantiles_approx(_delays(spark, data_dir))


def flow_hourly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flow and UTC hour: probes, mean delay, data sent and received, unshifted loss."""
    c, f = captures(spark, data_dir, PROBES_AND_DATA), flows(spark, data_dir)
    return reports.flow_hourly_scorecard(delay_ops.probe_delays(c, f), loss_ops.flow_data_captures(c, f))


_FLOW_DATA_SQL = PROBE_DELAYS_SQL + """,
data AS (
  SELECT c.ip_src, c.ip_dst, c.ts_ns, c.eth_src = lower(f.src_mac) AS is_sent, c.eth_dst = lower(f.dst_mac) AS is_received
  FROM captures c JOIN flow_catalog f ON c.ip_src = f.ip_src AND c.ip_dst = f.ip_dst
  WHERE c.protocols = 'eth:ethertype:ip:tcp:data'
)
"""

FLOW_HOURLY_SCORECARD_SQL = _FLOW_DATA_SQL + """,
p AS (SELECT ip_src, ip_dst, sent_ns - sent_ns % 3600000000000 AS h, count(*) AS probes, avg(delay_ns) AS mean_delay_ns
      FROM delays GROUP BY 1, 2, 3),
t AS (SELECT ip_src, ip_dst, ts_ns - ts_ns % 3600000000000 AS h, count(*) FILTER (WHERE is_sent) AS data_sent,
             count(*) FILTER (WHERE is_received) AS data_received FROM data GROUP BY 1, 2, 3)
SELECT coalesce(p.ip_src, t.ip_src) AS ip_src, coalesce(p.ip_dst, t.ip_dst) AS ip_dst, coalesce(p.h, t.h) AS hour_start_ns,
       coalesce(probes, 0) AS probes, mean_delay_ns, coalesce(data_sent, 0) AS data_sent,
       coalesce(data_received, 0) AS data_received,
       CASE WHEN coalesce(data_sent, 0) > 0 THEN (data_sent - coalesce(data_received, 0)) / data_sent END AS loss_rate
FROM p FULL JOIN t ON p.ip_src = t.ip_src AND p.ip_dst = t.ip_dst AND p.h = t.h
WHERE coalesce(probes, 0) > 0 OR coalesce(data_sent, 0) > 0
"""


def delay_outlier_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe packets whose delay stands far above their flow's median."""
    return reports.delay_outlier_probes(materialize(_delays(spark, data_dir)))


DELAY_OUTLIER_PROBES_SQL = PROBE_DELAYS_SQL + """,
m AS (SELECT * FROM delays WHERE delay_ns IS NOT NULL),
med AS (
  SELECT ip_src, ip_dst, max(CASE WHEN r = greatest(1, (n + 1) // 2) THEN delay_ns END) AS median_ns FROM (
    SELECT ip_src, ip_dst, delay_ns, row_number() OVER (PARTITION BY ip_src, ip_dst ORDER BY delay_ns) AS r,
           count(*) OVER (PARTITION BY ip_src, ip_dst) AS n FROM m) GROUP BY 1, 2
),
dev AS (SELECT m.*, med.median_ns, abs(m.delay_ns - med.median_ns) AS d FROM m JOIN med USING (ip_src, ip_dst)),
mad AS (
  SELECT ip_src, ip_dst, max(CASE WHEN r = greatest(1, (n + 1) // 2) THEN d END) AS mad_ns FROM (
    SELECT ip_src, ip_dst, d, row_number() OVER (PARTITION BY ip_src, ip_dst ORDER BY d) AS r,
           count(*) OVER (PARTITION BY ip_src, ip_dst) AS n FROM dev) GROUP BY 1, 2
)
SELECT ip_src, ip_dst, ip_id, tcp_seq, sent_ns, delay_ns, median_ns, mad_ns
FROM dev JOIN mad USING (ip_src, ip_dst) WHERE delay_ns > median_ns + 5 * mad_ns
"""


def delay_outlier_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every unusually slow probe packet, the link or device that held it up longest."""
    probes, f = materialize(captures(spark, data_dir, PROBES).select(*PACKET_KEY, "ts_ns", "eth_src", "eth_dst")), flows(spark, data_dir)
    spans = materialize(delay_ops.flow_packet_spans(probes, f).where("sent_ns IS NOT NULL"))
    outliers = reports.delay_outlier_probes(spans.withColumn("delay_ns", F.col("received_ns") - F.col("sent_ns")))
    return packets.delay_causes(outliers, spans, materialize(packets.packet_stretches(probes)))


DELAY_OUTLIER_CAUSE_SQL = "WITH outliers AS (" + DELAY_OUTLIER_PROBES_SQL + "), " + PROBE_PACKETS_SQL.strip().removeprefix("WITH") + """,
steps AS (
  SELECT *, eth_src || '>' || eth_dst AS to_link, lag(eth_src || '>' || eth_dst) OVER w AS from_link, ts_ns - lag(ts_ns) OVER w AS took
  FROM probe_packets WINDOW w AS (PARTITION BY ip_src, ip_dst, ip_id, tcp_seq, packet_no ORDER BY ts_ns, eth_src, eth_dst)
),
held AS (
  SELECT *, took - min(took) OVER (PARTITION BY from_link, to_link) AS held_ns FROM steps WHERE from_link IS NOT NULL
),
named AS (
  SELECT o.*, (SELECT min(p.packet_no) FROM probe_packets p WHERE p.ip_src = o.ip_src AND p.ip_dst = o.ip_dst AND p.ts_ns = o.sent_ns
                 AND p.ip_id IS NOT DISTINCT FROM o.ip_id AND p.tcp_seq IS NOT DISTINCT FROM o.tcp_seq) AS packet_no
  FROM outliers o
)
SELECT n.ip_src, n.ip_dst, n.ip_id, n.tcp_seq, n.sent_ns, n.delay_ns, h.from_link, h.to_link, h.held_ns
FROM named n LEFT JOIN held h ON h.ip_src = n.ip_src AND h.ip_dst = n.ip_dst AND h.packet_no = n.packet_no
  AND h.ip_id IS NOT DISTINCT FROM n.ip_id AND h.tcp_seq IS NOT DISTINCT FROM n.tcp_seq
QUALIFY row_number() OVER (PARTITION BY n.ip_src, n.ip_dst, n.ip_id, n.tcp_seq, n.sent_ns
                           ORDER BY h.held_ns DESC, h.from_link, h.to_link) = 1
"""


def distinct_packets_per_port_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct packets sent per MAC, exact for small counts."""
    return reports.distinct_packets_per_port_approx(captures(spark, data_dir))


def unmonitored_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """IP pairs carrying TCP traffic that the flow catalog does not list."""
    return reports.unmonitored_flows(captures(spark, data_dir), flows(spark, data_dir))


UNMONITORED_FLOWS_SQL = TYPED_CAPTURES_SQL + """
SELECT ip_src, ip_dst, count(*) AS captures, CAST(coalesce(sum(length), 0) AS BIGINT) AS total_bytes,
       min(ts_ns) AS first_ns, max(ts_ns) AS last_ns
FROM captures c
WHERE protocols IN ('eth:ethertype:ip:tcp', 'eth:ethertype:ip:tcp:data') AND ip_src IS NOT NULL AND ip_dst IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM flow_catalog f WHERE f.ip_src = c.ip_src AND f.ip_dst = c.ip_dst)
GROUP BY ip_src, ip_dst
"""


def idle_catalog_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogued flows for which no capture was sent at all."""
    return reports.idle_catalog_flows(captures(spark, data_dir, repeats=True), flows(spark, data_dir))


IDLE_CATALOG_FLOWS_SQL = TYPED_CAPTURES_SQL + """
SELECT flow_id, ip_src, ip_dst, src_mac, dst_mac FROM flow_catalog f
WHERE NOT EXISTS (SELECT 1 FROM captures c WHERE c.ip_src = f.ip_src AND c.ip_dst = f.ip_dst AND c.eth_src = lower(f.src_mac))
"""


def flow_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per catalogued flow combining delay, jitter, loss and volume."""
    c, f = captures(spark, data_dir, None), flows(spark, data_dir)
    delays = materialize(delay_ops.probe_delays(captures(spark, data_dir, PROBES, repeats=True), f))
    return reports.flow_health_summary(f, delays, jitter.jitter_adjacent(delays), loss_ops.flow_data_captures(c, f), c)


FLOW_HEALTH_SUMMARY_SQL = _FLOW_DATA_SQL + """,
s AS (SELECT ip_src, ip_dst, count(*) AS probes, count(delay_ns) AS received FROM delays GROUP BY 1, 2),
r AS (SELECT ip_src, ip_dst, delay_ns, row_number() OVER (PARTITION BY ip_src, ip_dst ORDER BY delay_ns) AS rn,
             count(*) OVER (PARTITION BY ip_src, ip_dst) AS n FROM delays WHERE delay_ns IS NOT NULL),
p AS (SELECT ip_src, ip_dst, max(CASE WHEN rn = greatest(1, (n + 1) // 2) THEN delay_ns END) AS p50 FROM r GROUP BY 1, 2),
nj AS (SELECT ip_src, ip_dst, delay_ns - lag(delay_ns) OVER (PARTITION BY ip_src, ip_dst ORDER BY sent_ns, ip_id, tcp_seq NULLS FIRST) AS j
       FROM delays WHERE delay_ns IS NOT NULL),
j AS (SELECT ip_src, ip_dst, avg(abs(j)) AS mj FROM nj WHERE j IS NOT NULL GROUP BY 1, 2),
t AS (SELECT ip_src, ip_dst, count(*) FILTER (WHERE is_sent) AS ds, count(*) FILTER (WHERE is_received) AS dr FROM data GROUP BY 1, 2),
b AS (SELECT c.ip_src, c.ip_dst, sum(c.length) AS sb FROM captures c JOIN flow_catalog f
        ON c.ip_src = f.ip_src AND c.ip_dst = f.ip_dst AND c.eth_src = lower(f.src_mac) GROUP BY 1, 2)
SELECT f.ip_src, f.ip_dst, coalesce(s.probes, 0) AS probes, coalesce(s.received, 0) AS received, p.p50 AS p50_delay_ns,
       j.mj AS mean_abs_jitter_ns, coalesce(t.ds, 0) AS data_sent, coalesce(t.dr, 0) AS data_received,
       CASE WHEN coalesce(t.ds, 0) > 0 THEN (t.ds - coalesce(t.dr, 0)) / t.ds END AS loss_rate,
       CAST(coalesce(b.sb, 0) AS BIGINT) AS sent_bytes
FROM flow_catalog f LEFT JOIN s USING (ip_src, ip_dst) LEFT JOIN p USING (ip_src, ip_dst)
LEFT JOIN j USING (ip_src, ip_dst) LEFT JOIN t USING (ip_src, ip_dst) LEFT JOIN b USING (ip_src, ip_dst)
"""


def stored_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health of the stored delay series per flow."""
    return reports.stored_delay_summary(table(spark, data_dir, "delay_history"))


STORED_DELAY_SUMMARY_SQL = """
SELECT star_port AS ip_src, end_port AS ip_dst, count(*) AS rows, count(*) FILTER (WHERE delay > 0) AS usable,
       count(*) FILTER (WHERE delay = 0) AS zero, count(*) FILTER (WHERE delay < 0) AS negative,
       count(*) FILTER (WHERE rk > 1) AS repeated, avg(delay) FILTER (WHERE delay > 0) AS mean_usable_ns
FROM (SELECT *, row_number() OVER (PARTITION BY star_port, end_port, ip_id, tcp_seq, delay ORDER BY id) AS rk
      FROM delay_history)
GROUP BY star_port, end_port
"""


def flow_capture_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sent and received captures per catalogued flow and protocol stack."""
    return reports.flow_capture_counts(captures(spark, data_dir), flows(spark, data_dir))


FLOW_CAPTURE_COUNTS_SQL = TYPED_CAPTURES_SQL + """
SELECT * FROM (
  SELECT c.ip_src, c.ip_dst, c.protocols, count(*) FILTER (WHERE c.eth_src = lower(f.src_mac)) AS sent,
         count(*) FILTER (WHERE c.eth_dst = lower(f.dst_mac)) AS received
  FROM captures c JOIN flow_catalog f ON c.ip_src = f.ip_src AND c.ip_dst = f.ip_dst
  GROUP BY c.ip_src, c.ip_dst, c.protocols)
WHERE sent > 0 OR received > 0
"""


def flow_delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flow, measured probe delays counted in log-scale buckets."""
    return reports.flow_delay_histogram(_delays(spark, data_dir))


def flow_reordering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flow and hour, answered probe packets that arrived out of send order."""
    return reports.flow_reordering(materialize(_delays(spark, data_dir)))


FLOW_REORDERING_SQL = PROBE_DELAYS_SQL + """,
o AS (
  SELECT ip_src, ip_dst, sent_ns, received_ns,
         lag(received_ns) OVER (PARTITION BY ip_src, ip_dst ORDER BY sent_ns, ip_id, tcp_seq NULLS FIRST) AS prev
  FROM delays WHERE received_ns IS NOT NULL
)
SELECT ip_src, ip_dst, sent_ns - sent_ns % 3600000000000 AS hour_start_ns, count(*) AS packets,
       count(*) FILTER (WHERE received_ns < prev) AS reordered,
       count(*) FILTER (WHERE received_ns < prev) / count(*) AS reordered_share
FROM o GROUP BY 1, 2, 3
"""
