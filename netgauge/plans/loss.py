"""Loss jobs: shifted one-second packet loss per flow, and its alert report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netgauge.operators import delay as delay_ops
from netgauge.operators import loss as loss_ops
from netgauge.operators import reports
from netgauge.plans.common import PROBE_DELAYS_SQL, PROBES_AND_DATA, captures, flows
from netgauge.plans.storing import RESULTS, stored_result, store_packet_loss
from netgauge.schema import PACKET_KEY
from netgauge.session import materialize

# Alert thresholds of the loss report: enough data sent and a high loss rate.
HOTSPOT_MIN_SENT = 10
HOTSPOT_MIN_RATE = 0.2


def _stored_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe and data captures, read and de-duplicated once for the several branches of a loss job."""
    return materialize(captures(spark, data_dir, PROBES_AND_DATA).select(*PACKET_KEY, "ts_ns", "eth_src", "eth_dst"))


def packet_loss_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flow and second, loss with the receive window shifted by the window's first measured delay."""
    c, f = _stored_captures(spark, data_dir), flows(spark, data_dir)
    return stored_result(spark, RESULTS["loss"], lambda target: store_packet_loss(c, f, target))


# Shared SQL start: flow data captures and per-window sent counts.
_LOSS_BASE_SQL = PROBE_DELAYS_SQL + """,
data AS (
  SELECT c.ip_src, c.ip_dst, c.ts_ns, c.eth_src = lower(f.src_mac) AS is_sent, c.eth_dst = lower(f.dst_mac) AS is_received
  FROM captures c JOIN flow_catalog f ON c.ip_src = f.ip_src AND c.ip_dst = f.ip_dst
  WHERE c.protocols = 'eth:ethertype:ip:tcp:data'
),
sent AS (
  SELECT ip_src, ip_dst, ts_ns - ts_ns % 1000000000 AS start_ns, count(*) AS sent
  FROM data WHERE is_sent GROUP BY 1, 2, 3
)
"""

_LOSS_TAIL_SQL = """
SELECT w.ip_src, w.ip_dst, w.start_ns, w.start_ns + 1000000000 AS end_ns, w.shift_ns, w.sent,
       count(d.ts_ns) AS received, (w.sent - count(d.ts_ns)) / w.sent AS loss_rate
FROM windows w LEFT JOIN data d
  ON d.is_received AND d.ip_src = w.ip_src AND d.ip_dst = w.ip_dst
 AND d.ts_ns >= w.start_ns + w.shift_ns AND d.ts_ns < w.start_ns + w.shift_ns + 1000000000
GROUP BY w.ip_src, w.ip_dst, w.start_ns, w.shift_ns, w.sent
"""

_WINDOW_SHIFTS_SQL = _LOSS_BASE_SQL + """,
shifts AS (
  SELECT ip_src, ip_dst, sent_ns - sent_ns % 1000000000 AS start_ns, delay_ns AS shift_ns
  FROM delays WHERE delay_ns IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ip_src, ip_dst, sent_ns - sent_ns % 1000000000
                             ORDER BY sent_ns, ip_id, tcp_seq NULLS FIRST) = 1
),
windows AS (
  SELECT s.ip_src, s.ip_dst, s.start_ns, s.sent, coalesce(h.shift_ns, 0) AS shift_ns
  FROM sent s LEFT JOIN shifts h ON s.ip_src = h.ip_src AND s.ip_dst = h.ip_dst AND s.start_ns = h.start_ns
)
"""

PACKET_LOSS_WINDOWS_SQL = _WINDOW_SHIFTS_SQL + _LOSS_TAIL_SQL


def packet_loss_first_probe_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flow and second, loss with every window shifted by the delay of the flow's first probe."""
    c, f = _stored_captures(spark, data_dir), flows(spark, data_dir)
    first = delay_ops.first_probe_delay(delay_ops.probe_delays(c, f))
    return loss_ops.packet_loss_flow_shift(c, f, first)


PACKET_LOSS_FIRST_PROBE_SHIFT_SQL = _LOSS_BASE_SQL + """,
first AS (
  SELECT ip_src, ip_dst, delay_ns FROM delays
  QUALIFY row_number() OVER (PARTITION BY ip_src, ip_dst ORDER BY sent_ns, ip_id, tcp_seq NULLS FIRST) = 1
),
windows AS (
  SELECT s.ip_src, s.ip_dst, s.start_ns, s.sent, coalesce(h.delay_ns, 0) AS shift_ns
  FROM sent s LEFT JOIN first h ON s.ip_src = h.ip_src AND s.ip_dst = h.ip_dst
)
""" + _LOSS_TAIL_SQL


def loss_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss windows worth an alert, with the length of the run of alert windows each belongs to."""
    return reports.loss_hotspots(packet_loss_windows(spark, data_dir), HOTSPOT_MIN_SENT, HOTSPOT_MIN_RATE)


LOSS_HOTSPOTS_SQL = _WINDOW_SHIFTS_SQL + ", loss AS (" + _LOSS_TAIL_SQL + f""")
, kept AS (
  SELECT *, start_ns // 1000000000 - row_number() OVER (PARTITION BY ip_src, ip_dst ORDER BY start_ns) AS island
  FROM loss WHERE sent >= {HOTSPOT_MIN_SENT} AND loss_rate >= {HOTSPOT_MIN_RATE}
)
SELECT ip_src, ip_dst, start_ns, end_ns, shift_ns, sent, received, loss_rate,
       count(*) OVER (PARTITION BY ip_src, ip_dst, island) AS run_windows
FROM kept
"""
