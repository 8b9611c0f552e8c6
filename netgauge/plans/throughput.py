"""Throughput jobs: per port and per link, in tumbling windows or over one open span, and traffic reports."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from netgauge.operators import throughput as tp
from netgauge.operators.selection import filter_open_span
from netgauge.plans.common import TYPED_CAPTURES_SQL, captures
from netgauge.plans.storing import RESULTS, store_link_throughput, store_port_throughput, stored_result
from netgauge.session import new_work_dir
from netgauge.sinks.tables import Target

# The open span the span reports cover: ten minutes from 2026-03-02T01:00:00Z.
SPAN_START_NS = 1772413200000000000
SPAN_END_NS = 1772413800000000000


def port_throughput_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and bytes per second sent by each MAC in every 500 ms window."""
    c = captures(spark, data_dir)
    return stored_result(spark, RESULTS["port"], lambda target: store_port_throughput(c, target))


PORT_THROUGHPUT_WINDOWS_SQL = TYPED_CAPTURES_SQL + """
SELECT eth_src, ts_ns - ts_ns % 500000000 AS start_ns, ts_ns - ts_ns % 500000000 + 500000000 AS end_ns,
       CAST(coalesce(sum(length), 0) AS BIGINT) AS total_bytes,
       CAST(coalesce(sum(length), 0) AS DOUBLE) / 0.5 AS bytes_per_s, max(ts_ns) AS last_ns
FROM captures GROUP BY 1, 2
"""


def link_throughput_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and bytes per second on each link in every 500 ms window."""
    stored = Target(os.path.join(new_work_dir(spark, "link-throughput"), "rows"))
    return store_link_throughput(captures(spark, data_dir), stored, dt.datetime.now(dt.timezone.utc))


LINK_THROUGHPUT_WINDOWS_SQL = TYPED_CAPTURES_SQL + """
SELECT eth_src, eth_dst, ip_src, ip_dst, ts_ns - ts_ns % 500000000 AS start_ns,
       ts_ns - ts_ns % 500000000 + 500000000 AS end_ns,
       CAST(coalesce(sum(length), 0) AS BIGINT) AS total_bytes,
       CAST(coalesce(sum(length), 0) AS DOUBLE) / 0.5 AS bytes_per_s
FROM captures WHERE ip_src IS NOT NULL AND ip_dst IS NOT NULL GROUP BY 1, 2, 3, 4, 5
"""


def port_throughput_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes per second sent by each MAC over the report's open span."""
    inside = captures(spark, data_dir, select=lambda c: filter_open_span(c, "ts_ns", SPAN_START_NS, SPAN_END_NS))
    return tp.port_throughput_span(inside, SPAN_START_NS, SPAN_END_NS)


PORT_THROUGHPUT_SPAN_SQL = TYPED_CAPTURES_SQL + f"""
SELECT eth_src, CAST({SPAN_START_NS} AS BIGINT) AS start_ns, CAST({SPAN_END_NS} AS BIGINT) AS end_ns,
       CAST(coalesce(sum(length), 0) AS BIGINT) AS total_bytes,
       CAST(coalesce(sum(length), 0) AS DOUBLE) / 600.0 AS bytes_per_s, max(ts_ns) AS last_ns
FROM captures WHERE ts_ns > {SPAN_START_NS} AND ts_ns < {SPAN_END_NS} GROUP BY 1
"""


def link_throughput_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and bytes per second on each link over the report's open span."""
    inside = captures(spark, data_dir, select=lambda c: filter_open_span(c, "ts_ns", SPAN_START_NS, SPAN_END_NS))
    return tp.link_throughput_span(inside, SPAN_START_NS, SPAN_END_NS)


LINK_THROUGHPUT_SPAN_SQL = TYPED_CAPTURES_SQL + f"""
SELECT eth_src, eth_dst, ip_src, ip_dst, CAST({SPAN_START_NS} AS BIGINT) AS start_ns,
       CAST({SPAN_END_NS} AS BIGINT) AS end_ns, CAST(coalesce(sum(length), 0) AS BIGINT) AS total_bytes,
       CAST(coalesce(sum(length), 0) AS DOUBLE) / 600.0 AS bytes_per_s
FROM captures WHERE ts_ns > {SPAN_START_NS} AND ts_ns < {SPAN_END_NS}
  AND ip_src IS NOT NULL AND ip_dst IS NOT NULL GROUP BY 1, 2, 3, 4
"""


def port_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last capture time, captures and bytes per sending MAC."""
    return tp.port_first_last_seen(captures(spark, data_dir))


PORT_FIRST_LAST_SEEN_SQL = TYPED_CAPTURES_SQL + """
SELECT eth_src, min(ts_ns) AS first_ns, max(ts_ns) AS last_ns, count(*) AS captures,
       CAST(coalesce(sum(length), 0) AS BIGINT) AS total_bytes
FROM captures GROUP BY 1
"""


def top_talker_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten MACs that sent the most bytes."""
    return tp.top_talker_ports(captures(spark, data_dir), 10)


TOP_TALKER_PORTS_SQL = TYPED_CAPTURES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY total_bytes DESC, eth_src) AS INTEGER) AS rank, eth_src, total_bytes, captures
FROM (SELECT eth_src, CAST(coalesce(sum(length), 0) AS BIGINT) AS total_bytes, count(*) AS captures
      FROM captures GROUP BY 1)
ORDER BY total_bytes DESC, eth_src LIMIT 10
"""


def busiest_links_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each UTC hour, the three links that carried the most bytes."""
    return tp.busiest_links_per_hour(captures(spark, data_dir), 3)


BUSIEST_LINKS_PER_HOUR_SQL = TYPED_CAPTURES_SQL + """
SELECT hour_start_ns, rank, eth_src, eth_dst, ip_src, ip_dst, total_bytes FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY hour_start_ns
                ORDER BY total_bytes DESC, eth_src, eth_dst, ip_src, ip_dst) AS INTEGER) AS rank
  FROM (SELECT ts_ns - ts_ns % 3600000000000 AS hour_start_ns, eth_src, eth_dst, ip_src, ip_dst,
               CAST(coalesce(sum(length), 0) AS BIGINT) AS total_bytes
        FROM captures WHERE ip_src IS NOT NULL AND ip_dst IS NOT NULL GROUP BY 1, 2, 3, 4, 5))
WHERE rank <= 3
"""


def throughput_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes per MAC by minute, with hourly and whole-capture subtotals."""
    return tp.throughput_rollup(captures(spark, data_dir))


THROUGHPUT_ROLLUP_SQL = TYPED_CAPTURES_SQL + """
SELECT eth_src, hour_start_ns, minute_start_ns, count(*) AS captures,
       CAST(coalesce(sum(length), 0) AS BIGINT) AS total_bytes
FROM (SELECT eth_src, length, ts_ns - ts_ns % 3600000000000 AS hour_start_ns,
             ts_ns - ts_ns % 60000000000 AS minute_start_ns FROM captures)
GROUP BY GROUPING SETS ((eth_src, hour_start_ns, minute_start_ns), (eth_src, hour_start_ns), (eth_src))
"""


def protocol_mix_per_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each MAC's sent bytes split across protocol stacks."""
    return tp.protocol_mix_per_port(captures(spark, data_dir))


PROTOCOL_MIX_PER_PORT_SQL = TYPED_CAPTURES_SQL + """
SELECT eth_src, protocols, captures, total_bytes,
       CASE WHEN sum(total_bytes) OVER (PARTITION BY eth_src) <> 0
            THEN total_bytes / sum(total_bytes) OVER (PARTITION BY eth_src) END AS share
FROM (SELECT eth_src, protocols, count(*) AS captures, CAST(coalesce(sum(length), 0) AS BIGINT) AS total_bytes
      FROM captures GROUP BY 1, 2)
"""


def observed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory of unicast links with traffic volume and the IP pairs crossing each."""
    return tp.observed_links(captures(spark, data_dir))


OBSERVED_LINKS_SQL = TYPED_CAPTURES_SQL + """
SELECT eth_src, eth_dst, count(*) AS captures, CAST(coalesce(sum(length), 0) AS BIGINT) AS total_bytes,
       count(DISTINCT CASE WHEN ip_src IS NOT NULL AND ip_dst IS NOT NULL THEN (ip_src, ip_dst) END) AS ip_pairs,
       min(ts_ns) AS first_ns, max(ts_ns) AS last_ns
FROM captures WHERE eth_dst <> 'ff:ff:ff:ff:ff:ff' AND NOT starts_with(eth_dst, '01:00:5e:')
GROUP BY 1, 2
"""


def link_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throughput of each link in every 500 ms window as a share of its capacity, to find saturated hops."""
    inventory = spark.read.parquet(os.path.join(data_dir, "link_capacity.parquet"))
    return tp.link_utilization(captures(spark, data_dir), inventory)


LINK_UTILIZATION_SQL = TYPED_CAPTURES_SQL + """
SELECT c.*, total_bytes / 2 * 8 / 0.5 AS bits_per_s, l.capacity_bps,
       total_bytes / 2 * 8 / 0.5 / l.capacity_bps AS utilization
FROM (SELECT eth_src, eth_dst, ts_ns - ts_ns % 500000000 AS start_ns, ts_ns - ts_ns % 500000000 + 500000000 AS end_ns,
             CAST(coalesce(sum(length), 0) AS BIGINT) AS total_bytes
      FROM captures WHERE eth_dst <> 'ff:ff:ff:ff:ff:ff' AND eth_dst NOT LIKE '01:00:5e:%' GROUP BY 1, 2, 3, 4) c
LEFT JOIN (SELECT least(lower(mac_a), lower(mac_b)) AS low, greatest(lower(mac_a), lower(mac_b)) AS high,
                  arg_max(capacity_bps, link_id) AS capacity_bps
           FROM link_capacity WHERE mac_a IS NOT NULL AND mac_b IS NOT NULL AND capacity_bps > 0 GROUP BY 1, 2) l
  ON l.low = least(eth_src, eth_dst) AND l.high = greatest(eth_src, eth_dst) AND eth_src IS NOT NULL
"""
