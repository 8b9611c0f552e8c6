"""Loading the input tables of a data folder, and the typed-capture SQL shared by the SQL checks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from netgauge.operators.ingest import canonical_captures, typed_captures
from netgauge.schema import DATA_STACK, OSPF_STACK, PROBE_STACK

# Stack selections of the metrics that read only some protocols.
PROBES = (PROBE_STACK,)
PROBES_AND_DATA = (PROBE_STACK, DATA_STACK)
OSPF = (OSPF_STACK,)
from netgauge.sources.captures import read_raw_captures
from netgauge.sources.tables import read_flows, read_table


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def raw_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw capture export, all text."""
    return read_raw_captures(spark, table_path(data_dir, "capture_log"))


def captures(spark: SparkSession, data_dir: str, stacks: tuple[str, ...] | None = None, **options) -> DataFrame:
    """Typed captures with a usable time, one per document (the canonical table's rows).

    ``stacks`` restricts them to those exact protocol stacks, for metrics that read only those.
    ``select`` and ``repeats`` are those of ``typed_captures``.
    """
    return canonical_captures(raw_captures(spark, data_dir), stacks, **options)


def all_captures(spark: SparkSession, data_dir: str, stacks: tuple[str, ...] | None = None, **options) -> DataFrame:
    """Typed captures, one per document, including those with a NULL ``ts_ns``."""
    return typed_captures(raw_captures(spark, data_dir), stacks, **options)


def flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flow catalog."""
    return read_flows(spark, table_path(data_dir, "flow_catalog"))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Any table of the data folder."""
    return read_table(spark, table_path(data_dir, name))


# Typed captures in DuckDB SQL, one row per doc_id, NULL ts_ns kept: the common
# start of the SQL statements that check the Spark jobs.
TYPED_CAPTURES_SQL = r"""
WITH raw_one AS (
  SELECT * FROM capture_log QUALIFY row_number() OVER (PARTITION BY doc_id) = 1
),
all_captures AS (
  SELECT doc_id,
    CASE WHEN regexp_full_match(time_epoch, '[0-9]+(\.[0-9]{1,9})?')
         THEN TRY_CAST(TRY_CAST(time_epoch AS DECIMAL(20,9)) * 1000000000 AS BIGINT) END AS ts_ns,
    protocols,
    lower(eth_src) AS eth_src,
    lower(eth_dst) AS eth_dst,
    coalesce(ip_src, src_ip) AS ip_src,
    ip_dst,
    ip_id,
    CASE WHEN regexp_full_match(tcp_seq, '-?[0-9]+') THEN TRY_CAST(tcp_seq AS BIGINT) END AS tcp_seq,
    CASE WHEN regexp_full_match(length, '-?[0-9]+') THEN TRY_CAST(length AS BIGINT) END AS length,
    CASE WHEN regexp_full_match(ospf_type, '-?[0-9]+') THEN TRY_CAST(ospf_type AS INTEGER) END AS ospf_type,
    TRY_CAST(ingest_time AS TIMESTAMP) AS ingest_ts,
    protocol_type
  FROM raw_one
),
captures AS (SELECT * FROM all_captures WHERE ts_ns IS NOT NULL)
"""

# Probe packets in DuckDB SQL: probe captures grouped by packet key and split at 1 s gaps.
PROBE_PACKETS_SQL = TYPED_CAPTURES_SQL + r""",
probes AS (SELECT * FROM captures WHERE protocols = 'eth:ethertype:ip:tcp'),
probe_breaks AS (
  SELECT *, CASE WHEN ts_ns - lag(ts_ns) OVER k <= 1000000000 THEN 0 ELSE 1 END AS brk
  FROM probes WINDOW k AS (PARTITION BY ip_src, ip_dst, protocols, ip_id, tcp_seq ORDER BY ts_ns)
),
probe_packets AS (
  SELECT *, sum(brk) OVER (PARTITION BY ip_src, ip_dst, protocols, ip_id, tcp_seq ORDER BY ts_ns
                           ROWS UNBOUNDED PRECEDING) AS packet_no
  FROM probe_breaks
)
"""

# Flow-matched probe delays in DuckDB SQL (the delay series every delay metric starts from).
PROBE_DELAYS_SQL = TYPED_CAPTURES_SQL + r""",
flow_probes AS (
  SELECT c.*, c.eth_src = lower(f.src_mac) AS is_sent, c.eth_dst = lower(f.dst_mac) AS is_received
  FROM captures c JOIN flow_catalog f ON c.ip_src = f.ip_src AND c.ip_dst = f.ip_dst
  WHERE c.protocols = 'eth:ethertype:ip:tcp'
),
flow_breaks AS (
  SELECT *, CASE WHEN ts_ns - lag(ts_ns) OVER k <= 1000000000 THEN 0 ELSE 1 END AS brk
  FROM flow_probes WINDOW k AS (PARTITION BY ip_src, ip_dst, protocols, ip_id, tcp_seq ORDER BY ts_ns)
),
flow_packets AS (
  SELECT *, sum(brk) OVER (PARTITION BY ip_src, ip_dst, protocols, ip_id, tcp_seq ORDER BY ts_ns
                           ROWS UNBOUNDED PRECEDING) AS packet_no
  FROM flow_breaks
),
delays AS (
  SELECT ip_src, ip_dst, ip_id, tcp_seq,
         min(CASE WHEN is_sent THEN ts_ns END) AS sent_ns,
         max(CASE WHEN is_received THEN ts_ns END) AS received_ns,
         max(CASE WHEN is_received THEN ts_ns END) - min(CASE WHEN is_sent THEN ts_ns END) AS delay_ns
  FROM flow_packets
  GROUP BY ip_src, ip_dst, protocols, ip_id, tcp_seq, packet_no
  HAVING min(CASE WHEN is_sent THEN ts_ns END) IS NOT NULL
)
"""
