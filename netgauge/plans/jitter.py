"""Jitter jobs: from the captures' delay series, and resumed over the stored delay table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from netgauge.operators import delay as delay_ops
from netgauge.operators import jitter
from netgauge.plans.common import PROBE_DELAYS_SQL, PROBES, captures, flows, table
from netgauge.plans.storing import store_jitter, store_new_delays, stored_copy
from netgauge.session import materialize
from netgauge.sinks.tables import read_target


def _delays(spark: SparkSession, data_dir: str) -> DataFrame:
    # The numbering reads the delay series twice (bucket counts and rows): store it once.
    return materialize(delay_ops.probe_delays(captures(spark, data_dir, PROBES, repeats=True), flows(spark, data_dir)))


def jitter_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jitter over disjoint pairs of consecutive measured delays per flow."""
    return jitter.jitter_pairs(_delays(spark, data_dir))


_NUMBERED_SQL = PROBE_DELAYS_SQL + """,
numbered AS (
  SELECT ip_src, ip_dst, delay_ns,
         row_number() OVER w AS seq, lag(delay_ns) OVER w AS prev_delay_ns
  FROM delays WHERE delay_ns IS NOT NULL
  WINDOW w AS (PARTITION BY ip_src, ip_dst ORDER BY sent_ns, ip_id, tcp_seq NULLS FIRST)
)
"""

JITTER_PAIRS_SQL = _NUMBERED_SQL + """
SELECT ip_src, ip_dst, seq, delay_ns - prev_delay_ns AS jitter_ns FROM numbered WHERE seq % 2 = 0 AND delay_ns > 0
"""


def jitter_adjacent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed difference between every two adjacent measured delays per flow."""
    return jitter.jitter_adjacent(_delays(spark, data_dir))


JITTER_ADJACENT_SQL = _NUMBERED_SQL + """
SELECT ip_src, ip_dst, seq, delay_ns - prev_delay_ns AS jitter_ns FROM numbered WHERE seq >= 2
"""


def stored_jitter_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """New disjoint-pair jitter over the stored delays past each flow's stored cursor, added to the jitter table."""
    jitters = stored_copy(table(spark, data_dir, "jitter_history"), "jitter-history")
    return store_jitter(table(spark, data_dir, "delay_history"), jitters, dt.datetime.now(dt.timezone.utc))


STORED_JITTER_RESUME_SQL = """
WITH cur AS (
  SELECT d.star_port, d.end_port, max(d.id) AS cursor
  FROM delay_history d JOIN (SELECT DISTINCT handle_id FROM jitter_history) j ON d.id = j.handle_id
  GROUP BY 1, 2
),
pending AS (
  SELECT d.id, d.star_port, d.end_port, d.delay FROM delay_history d
  LEFT JOIN cur c ON d.star_port = c.star_port AND d.end_port = c.end_port
  WHERE d.id > coalesce(c.cursor, 0)
),
n AS (
  SELECT *, row_number() OVER w AS seq, lag(delay) OVER w AS prev FROM pending
  WINDOW w AS (PARTITION BY star_port, end_port ORDER BY id)
)
SELECT star_port AS ip_src, end_port AS ip_dst, id AS handle_id, delay - prev AS jitter_ns
FROM n WHERE seq % 2 = 0 AND delay > 0
"""


def delay_jitter_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """One round of the two linked jobs: add the measured delays to the delay series, then resume jitter over it."""
    clock = dt.datetime.now(dt.timezone.utc)
    delays = stored_copy(table(spark, data_dir, "delay_history"), "delay-history")
    jitters = stored_copy(table(spark, data_dir, "jitter_history"), "jitter-history")
    store_new_delays(_delays(spark, data_dir), delays, clock)
    return store_jitter(read_target(spark, delays), jitters, clock)


# The delay series after the new delays were added, numbered per flow past its cursor.
DELAY_SERIES_NUMBERED_SQL = PROBE_DELAYS_SQL + """,
new AS (
  SELECT * FROM delays d WHERE delay_ns IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM delay_history h WHERE h.star_port = d.ip_src AND h.end_port = d.ip_dst
      AND h.ip_id IS NOT DISTINCT FROM d.ip_id AND TRY_CAST(h.tcp_seq AS BIGINT) IS NOT DISTINCT FROM d.tcp_seq)
  QUALIFY row_number() OVER (PARTITION BY ip_src, ip_dst, ip_id, tcp_seq ORDER BY sent_ns) = 1
),
series AS (
  SELECT id, star_port, end_port, delay FROM delay_history
  UNION ALL
  SELECT (SELECT coalesce(max(id), 0) FROM delay_history)
         + row_number() OVER (ORDER BY sent_ns, ip_src NULLS FIRST, ip_dst NULLS FIRST, ip_id NULLS FIRST, tcp_seq NULLS FIRST),
         ip_src, ip_dst, delay_ns FROM new
),
cur AS (
  SELECT star_port, end_port, max(id) AS cursor FROM series
  WHERE id IN (SELECT handle_id FROM jitter_history) GROUP BY 1, 2
),
n AS (
  SELECT s.*, row_number() OVER w AS seq, lag(delay) OVER w AS prev
  FROM series s LEFT JOIN cur c ON s.star_port = c.star_port AND s.end_port = c.end_port
  WHERE s.id > coalesce(c.cursor, 0) WINDOW w AS (PARTITION BY s.star_port, s.end_port ORDER BY s.id)
)
"""

DELAY_JITTER_CYCLE_SQL = DELAY_SERIES_NUMBERED_SQL + """
SELECT star_port AS ip_src, end_port AS ip_dst, CAST(id AS BIGINT) AS handle_id, CAST(delay - prev AS BIGINT) AS jitter_ns
FROM n WHERE seq % 2 = 0 AND delay > 0
"""


def latest_stored_jitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest stored jitter row."""
    return jitter.latest_stored_jitter(table(spark, data_dir, "jitter_history"))


LATEST_STORED_JITTER_SQL = """
SELECT id, jitter, handle_id, create_at FROM jitter_history ORDER BY id DESC LIMIT 1
"""
