"""Jobs over stored tables: typed delay series, keyed document store, rendered link results."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netgauge.operators import keyed, throughput
from netgauge.plans.common import TYPED_CAPTURES_SQL, captures, table
from netgauge.plans.storing import upsert_keyed_writes
from netgauge.session import new_work_dir
from netgauge.sinks.render import render_link_results as render
from netgauge.sinks.snapshots import latest_snapshot
from netgauge.sources.tables import typed_stored_delays

# Fixed clock for rendered results, so a rerun renders the same rows.
RENDER_CLOCK = dt.datetime(2026, 3, 2, 12, 0, 0)
# The sex value the keyed read-back selects.
READ_BACK_SEX = "男"


def stored_delay_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored delay series with proper types."""
    return typed_stored_delays(table(spark, data_dir, "delay_history"))


STORED_DELAY_TYPED_SQL = """
SELECT id, star_port AS ip_src, end_port AS ip_dst, ip_id,
       CASE WHEN regexp_full_match(tcp_seq, '-?[0-9]+') THEN TRY_CAST(tcp_seq AS BIGINT) END AS tcp_seq,
       delay AS delay_ns, TRY_CAST(try_strptime(create_at, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS create_at
FROM delay_history
"""


def _written_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed store after two rounds of upserts: the earlier half of the batches, then the others."""
    writes, root = table(spark, data_dir, "keyed_writes"), os.path.join(new_work_dir(spark, "documents"), "store")
    middle = writes.agg(F.floor(F.avg("batch_no"))).first()[0]
    for part in (writes.where(F.col("batch_no") <= F.lit(middle)), writes.where(F.col("batch_no") > F.lit(middle))):
        upsert_keyed_writes(spark, part, root)
    return latest_snapshot(spark, root)[1]


def keyed_document_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all keyed writes, last write winning, and read back one sex's documents by name."""
    return keyed.documents_with_sex(_written_store(spark, data_dir), READ_BACK_SEX)


KEYED_DOCUMENT_UPSERT_SQL = f"""
SELECT name, sex, age FROM (
  SELECT name, sex, age, row_number() OVER (PARTITION BY name ORDER BY batch_no DESC, write_id DESC) AS r
  FROM keyed_writes)
WHERE r = 1 AND sex = '{READ_BACK_SEX}' ORDER BY name
"""


def keyed_store_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed store after all writes, one document per name."""
    return keyed.store_overview(_written_store(spark, data_dir))


KEYED_STORE_SNAPSHOT_SQL = """
SELECT name, sex, age, writes, write_id AS last_write_id FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY batch_no DESC, write_id DESC) AS r,
         count(*) OVER (PARTITION BY name) AS writes
  FROM keyed_writes)
WHERE r = 1
"""


def keyed_write_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names written more than once inside one batch."""
    return keyed.keyed_write_conflicts(table(spark, data_dir, "keyed_writes"))


KEYED_WRITE_CONFLICTS_SQL = """
SELECT batch_no, name, count(*) AS writes, max(write_id) AS winner_write_id,
       count(DISTINCT (sex, age)) > 1 AS differs
FROM keyed_writes GROUP BY batch_no, name HAVING count(*) >= 2
"""


def render_link_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link throughput windows rendered into the stored result layout."""
    return render(throughput.link_throughput_windows(captures(spark, data_dir)), RENDER_CLOCK)


RENDER_LINK_RESULTS_SQL = TYPED_CAPTURES_SQL + """,
w AS (
  SELECT eth_src, eth_dst, ip_src, ip_dst, ts_ns - ts_ns % 500000000 AS start_ns,
         CAST(coalesce(sum(length), 0) AS BIGINT) AS total_bytes
  FROM captures WHERE ip_src IS NOT NULL AND ip_dst IS NOT NULL GROUP BY 1, 2, 3, 4, 5
)
SELECT 'link' AS type, eth_src, eth_dst, ip_src, ip_dst,
       printf('%d.%09d', start_ns // 1000000000, start_ns % 1000000000) AS start_time,
       printf('%d.%09d', (start_ns + 500000000) // 1000000000, (start_ns + 500000000) % 1000000000) AS end_time,
       total_bytes AS total_length, total_bytes / 0.5 AS throughput, '2026-03-02 12:00:00' AS create_at
FROM w
"""
