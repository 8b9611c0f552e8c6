"""Delay jobs: the per-packet delay series, each flow's first probe, and send/receive pairing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netgauge.operators import delay as delay_ops
from netgauge.plans.common import PROBE_DELAYS_SQL, PROBES, captures, flows
from netgauge.plans.storing import RESULTS, store_first_probe_delay, store_probe_delays, stored_result


def probe_delay_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end delay of every sent probe packet of every catalogued flow."""
    c, f = captures(spark, data_dir, PROBES, repeats=True), flows(spark, data_dir)
    return stored_result(spark, RESULTS["delay"], lambda target: store_probe_delays(c, f, target))


PROBE_DELAY_SERIES_SQL = PROBE_DELAYS_SQL + "SELECT * FROM delays"


def first_probe_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogued flow, the delay of its earliest sent probe packet."""
    c, f = captures(spark, data_dir, PROBES, repeats=True), flows(spark, data_dir)
    return stored_result(spark, RESULTS["delay"], lambda target: store_first_probe_delay(c, f, target))


FIRST_PROBE_DELAY_SQL = PROBE_DELAYS_SQL + """
SELECT ip_src, ip_dst, ip_id, tcp_seq, sent_ns, received_ns, delay_ns FROM delays
QUALIFY row_number() OVER (PARTITION BY ip_src, ip_dst ORDER BY sent_ns, ip_id, tcp_seq NULLS FIRST) = 1
"""


def send_receive_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sent probe capture of a catalogued flow paired with its packet's received captures."""
    return delay_ops.send_receive_pairs(captures(spark, data_dir, PROBES), flows(spark, data_dir))


SEND_RECEIVE_PAIRS_SQL = PROBE_DELAYS_SQL + """,
sent AS (SELECT * FROM flow_packets WHERE is_sent),
recv AS (SELECT * FROM flow_packets WHERE is_received)
SELECT s.ip_src, s.ip_dst, s.ip_id, s.tcp_seq, s.doc_id AS sent_doc_id, s.ts_ns AS sent_ns,
       r.doc_id AS received_doc_id, r.ts_ns AS received_ns
FROM sent s LEFT JOIN recv r
  ON s.ip_src = r.ip_src AND s.ip_dst = r.ip_dst AND s.protocols = r.protocols
 AND s.ip_id IS NOT DISTINCT FROM r.ip_id AND s.tcp_seq IS NOT DISTINCT FROM r.tcp_seq
 AND s.packet_no = r.packet_no
"""
