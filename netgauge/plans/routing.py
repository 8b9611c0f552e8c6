"""Routing jobs: OSPF convergence over the whole capture, per burst, and message counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from netgauge.operators import impact, routing
from netgauge.operators.delay import probe_delays
from netgauge.operators.loss import flow_data_captures
from netgauge.plans.common import OSPF, PROBE_DELAYS_SQL, PROBES_AND_DATA, TYPED_CAPTURES_SQL, captures, flows
from netgauge.plans.storing import RESULTS, store_route_convergence, stored_result
from netgauge.schema import PACKET_KEY
from netgauge.session import materialize


def route_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last link-state acknowledgment minus first database description, over the whole capture."""
    c = captures(spark, data_dir, OSPF, repeats=True)
    clock = dt.datetime.now(dt.timezone.utc)
    return stored_result(spark, RESULTS["convergence"], lambda target: store_route_convergence(c, target, clock))


ROUTE_CONVERGENCE_SQL = TYPED_CAPTURES_SQL + """
SELECT start_ns, end_ns, end_ns - start_ns AS convergence_ns FROM (
  SELECT min(CASE WHEN ospf_type = 2 THEN ts_ns END) AS start_ns, max(CASE WHEN ospf_type = 5 THEN ts_ns END) AS end_ns
  FROM captures WHERE protocols = 'eth:ethertype:ip:ospf')
WHERE start_ns IS NOT NULL AND end_ns IS NOT NULL
"""


def convergence_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convergence time per burst of link-state activity."""
    return routing.convergence_episodes(captures(spark, data_dir, OSPF))


CONVERGENCE_EPISODES_SQL = TYPED_CAPTURES_SQL + """,
o AS (SELECT ts_ns, ospf_type FROM captures WHERE protocols = 'eth:ethertype:ip:ospf' AND ospf_type BETWEEN 2 AND 5),
b AS (SELECT *, CASE WHEN ts_ns - lag(ts_ns) OVER (ORDER BY ts_ns) <= 60000000000 THEN 0 ELSE 1 END AS brk FROM o),
e AS (SELECT *, sum(brk) OVER (ORDER BY ts_ns ROWS UNBOUNDED PRECEDING) AS ep FROM b),
g AS (
  SELECT min(ts_ns) AS first_ns, max(ts_ns) AS last_ns, min(CASE WHEN ospf_type = 2 THEN ts_ns END) AS start_ns,
         max(CASE WHEN ospf_type = 5 THEN ts_ns END) AS end_ns, count(*) AS messages
  FROM e GROUP BY ep
)
SELECT first_ns, last_ns, start_ns, end_ns, end_ns - start_ns AS convergence_ns, messages
FROM g WHERE start_ns IS NOT NULL AND end_ns IS NOT NULL
"""


def convergence_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss and delay of every monitored flow during each convergence burst, against the ten minutes before."""
    used, f = materialize(captures(spark, data_dir, PROBES_AND_DATA).select(*PACKET_KEY, "ts_ns", "eth_src", "eth_dst")), flows(spark, data_dir)
    events = impact.flow_events(probe_delays(used, f), flow_data_captures(used, f))
    return impact.convergence_impact(materialize(convergence_episodes(spark, data_dir)), materialize(events))


CONVERGENCE_IMPACT_SQL = "WITH episodes AS (" + CONVERGENCE_EPISODES_SQL + "), " + PROBE_DELAYS_SQL.strip().removeprefix("WITH") + """,
spans AS (
  SELECT first_ns, last_ns, true AS during, first_ns AS lo, last_ns AS hi FROM episodes
  UNION ALL SELECT first_ns, last_ns, false, first_ns - 600000000000, first_ns - 1 FROM episodes
),
events AS (
  SELECT ip_src, ip_dst, sent_ns AS at_ns, 0 AS sent, 0 AS received, 1 AS probes, delay_ns FROM delays
  UNION ALL
  SELECT c.ip_src, c.ip_dst, ts_ns, CAST(c.eth_src = lower(f.src_mac) AS INT), CAST(c.eth_dst = lower(f.dst_mac) AS INT), 0, NULL
  FROM captures c JOIN flow_catalog f ON c.ip_src = f.ip_src AND c.ip_dst = f.ip_dst WHERE c.protocols = 'eth:ethertype:ip:tcp:data'
),
sums AS (
  SELECT first_ns, last_ns, ip_src, ip_dst,
         CAST(coalesce(sum(sent) FILTER (WHERE NOT during), 0) AS BIGINT) AS sent_before,
         CAST(coalesce(sum(sent) FILTER (WHERE during), 0) AS BIGINT) AS sent_during,
         sum(received) FILTER (WHERE NOT during) AS received_before, sum(received) FILTER (WHERE during) AS received_during,
         avg(delay_ns) FILTER (WHERE NOT during) AS mean_delay_before_ns, avg(delay_ns) FILTER (WHERE during) AS mean_delay_during_ns,
         coalesce(sum(probes) FILTER (WHERE during), 0) AS probes
  FROM spans JOIN events ON at_ns BETWEEN lo AND hi GROUP BY ALL
)
SELECT first_ns, last_ns, ip_src, ip_dst, sent_before, sent_during,
       CASE WHEN sent_before > 0 THEN (sent_before - received_before) / sent_before END AS loss_before,
       CASE WHEN sent_during > 0 THEN (sent_during - received_during) / sent_during END AS loss_during,
       mean_delay_before_ns, mean_delay_during_ns
FROM sums WHERE sent_during > 0 OR probes > 0
"""


def ospf_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """OSPF messages per sending interface and type."""
    return routing.ospf_message_counts(captures(spark, data_dir, OSPF))


OSPF_MESSAGE_COUNTS_SQL = TYPED_CAPTURES_SQL + """
SELECT eth_src, ospf_type, count(*) AS captures, min(ts_ns) AS first_ns, max(ts_ns) AS last_ns
FROM captures WHERE protocols = 'eth:ethertype:ip:ospf' GROUP BY eth_src, ospf_type
"""


def ospf_adjacencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Router interface pairs exchanging unicast OSPF messages, with counts per message type."""
    return routing.ospf_adjacencies(captures(spark, data_dir, OSPF))


OSPF_ADJACENCIES_SQL = TYPED_CAPTURES_SQL + """
SELECT least(eth_src, eth_dst) AS mac_a, greatest(eth_src, eth_dst) AS mac_b, count(*) AS messages,
       count(*) FILTER (WHERE ospf_type = 2) AS database_descriptions,
       count(*) FILTER (WHERE ospf_type = 3) AS link_state_requests,
       count(*) FILTER (WHERE ospf_type = 4) AS link_state_updates,
       count(*) FILTER (WHERE ospf_type = 5) AS link_state_acks,
       min(ts_ns) AS first_ns, max(ts_ns) AS last_ns
FROM captures
WHERE protocols = 'eth:ethertype:ip:ospf' AND eth_dst <> 'ff:ff:ff:ff:ff:ff' AND NOT starts_with(eth_dst, '01:00:5e:')
GROUP BY 1, 2
"""
