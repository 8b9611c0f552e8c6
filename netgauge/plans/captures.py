"""Capture jobs: ingest, field selections, bounded reads, quality reports and topology."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netgauge.operators import ingest, quality, selection, topology
from netgauge.operators.joins import broadcast_if_small, flow_endpoints
from netgauge.plans.common import TYPED_CAPTURES_SQL, all_captures, captures, flows, raw_captures
from netgauge.plans.common import table_path
from netgauge.plans.storing import ingest_captures, stored_result
from netgauge.session import new_work_dir
from netgauge.sinks.tables import Target
from netgauge.schema import CAPTURE_SCHEMA, PROBE_STACK

# The monitored flow and source address the selection reports look at.
WATCHED_SOURCE = "172.16.0.11"
WATCHED_DESTINATION = "172.16.8.42"
# Open span of the span selection: the first half second of 2026-03-02T01:00:00Z.
SPAN_START_NS = 1772413200000000000
SPAN_END_NS = 1772413200500000000
# Captures ingested after this instant are "recent".
RECENT_AFTER = dt.datetime(2026, 3, 2, 3, 0, 0, tzinfo=dt.timezone.utc)
EARLIEST_N = 100


def capture_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The canonical capture table: typed, one row per document, usable time only; the others go to quarantine."""
    quarantine = Target(os.path.join(new_work_dir(spark, "quarantine"), "rows"))
    return stored_result(
        spark,
        CAPTURE_SCHEMA,
        lambda target: ingest_captures(spark, table_path(data_dir, "capture_log"), target, quarantine),
    )


CAPTURE_INGEST_SQL = TYPED_CAPTURES_SQL + "SELECT * FROM captures"


def flow_probe_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captures matching every field of the watched flow's sent probes."""
    watched = selection.filter_all_of(flow_endpoints(flows(spark, data_dir)), ip_src=WATCHED_SOURCE, ip_dst=WATCHED_DESTINATION)
    senders = broadcast_if_small(watched.select("ip_src", "ip_dst", F.col("src_mac").alias("eth_src")))
    fields = dict(ip_src=WATCHED_SOURCE, ip_dst=WATCHED_DESTINATION, protocols=PROBE_STACK)
    matched = all_captures(
        spark, data_dir, (PROBE_STACK,),
        select=lambda c: selection.filter_all_of(c, **fields).join(senders, ["ip_src", "ip_dst", "eth_src"], "left_semi"),
    )
    return matched.select("doc_id", "ts_ns", "ip_id", "tcp_seq", "eth_dst", "length")


FLOW_PROBE_CAPTURES_SQL = TYPED_CAPTURES_SQL + f"""
SELECT c.doc_id, c.ts_ns, c.ip_id, c.tcp_seq, c.eth_dst, c.length
FROM all_captures c JOIN flow_catalog f ON c.ip_src = f.ip_src AND c.ip_dst = f.ip_dst
WHERE f.ip_src = '{WATCHED_SOURCE}' AND f.ip_dst = '{WATCHED_DESTINATION}'
  AND c.protocols = 'eth:ethertype:ip:tcp' AND c.eth_src = lower(f.src_mac)
"""


def captures_excluding_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captures whose source address is not the watched one; captures without one stay."""
    kept = selection.filter_none_of(all_captures(spark, data_dir), ip_src=WATCHED_SOURCE)
    return kept.select("doc_id", "ts_ns", "ip_src", "ip_dst", "protocols")


CAPTURES_EXCLUDING_SOURCE_SQL = TYPED_CAPTURES_SQL + f"""
SELECT doc_id, ts_ns, ip_src, ip_dst, protocols FROM all_captures WHERE ip_src IS DISTINCT FROM '{WATCHED_SOURCE}'
"""


def captures_in_open_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captures strictly inside the selection's span."""
    kept = all_captures(
        spark, data_dir, select=lambda c: selection.filter_open_span(c, "ts_ns", SPAN_START_NS, SPAN_END_NS)
    )
    return kept.select("doc_id", "ts_ns", "eth_src", "eth_dst", "length")


CAPTURES_IN_OPEN_SPAN_SQL = TYPED_CAPTURES_SQL + f"""
SELECT doc_id, ts_ns, eth_src, eth_dst, length FROM all_captures WHERE ts_ns > {SPAN_START_NS} AND ts_ns < {SPAN_END_NS}
"""


def recent_captures_from_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captures from the watched source (under either field name) ingested after the instant."""
    kept = all_captures(
        spark, data_dir,
        select=lambda c: selection.filter_after(selection.filter_all_of(c, ip_src=WATCHED_SOURCE), "ingest_ts", RECENT_AFTER),
    )
    return kept.select("doc_id", "ts_ns", "ingest_ts", "protocols", "ip_dst", "protocol_type")


RECENT_CAPTURES_FROM_SOURCE_SQL = TYPED_CAPTURES_SQL + f"""
SELECT doc_id, ts_ns, ingest_ts, protocols, ip_dst, protocol_type FROM all_captures
WHERE ip_src = '{WATCHED_SOURCE}' AND ingest_ts > TIMESTAMP '2026-03-02 03:00:00'
"""


def earliest_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 100 captures by capture time, then document id."""
    top = selection.first_n(captures(spark, data_dir), EARLIEST_N, ["ts_ns", "doc_id"])
    return top.select("rank", "doc_id", "ts_ns", "protocols", "ip_src", "ip_dst")


EARLIEST_CAPTURES_SQL = TYPED_CAPTURES_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY ts_ns, doc_id) AS INTEGER) AS rank, doc_id, ts_ns, protocols, ip_src, ip_dst
FROM captures ORDER BY ts_ns, doc_id LIMIT {EARLIEST_N}
"""


def duplicate_document_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents present more than once in the raw export, and whether the copies agree."""
    return quality.duplicate_document_report(raw_captures(spark, data_dir))


DUPLICATE_DOCUMENT_REPORT_SQL = """
SELECT doc_id, sum(n) AS copies, count(*) = 1 AS identical FROM (
  SELECT doc_id, time_epoch, protocols, eth_src, eth_dst, ip_src, ip_dst, ip_id, tcp_seq, length, ospf_type,
         ingest_time, src_ip, protocol_type, count(*) AS n
  FROM capture_log GROUP BY ALL)
GROUP BY doc_id HAVING sum(n) > 1
"""


def capture_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw field: rows, missing values and unreadable values."""
    return quality.capture_quality_report(raw_captures(spark, data_dir))


def ingest_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capture hour, how late captures reached the index."""
    return quality.ingest_lag_profile(captures(spark, data_dir))


INGEST_LAG_PROFILE_SQL = TYPED_CAPTURES_SQL + """,
l AS (SELECT ts_ns - ts_ns % 3600000000000 AS h,
             CAST(floor((epoch_us(ingest_ts) * 1000 - ts_ns) / 1000000.0) AS BIGINT) AS lag_ms
      FROM captures WHERE ingest_ts IS NOT NULL)
SELECT h AS hour_start_ns, count(*) AS captures, count(*) FILTER (WHERE lag_ms > 300000) AS late,
       count(*) FILTER (WHERE lag_ms < 0) AS early, max(lag_ms) AS max_lag_ms
FROM l GROUP BY h
"""


def topology_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAC addresses grouped into connected network segments."""
    return topology.topology_segments(all_captures(spark, data_dir, repeats=True))
