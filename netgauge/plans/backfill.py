"""Bringing stored loss and throughput windows up to date after captures arrived late."""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netgauge.functions.timebins import window_start
from netgauge.operators.delay import flow_packet_spans
from netgauge.operators.loss import FLOW, LOSS_COLUMNS, data_loss_windows, flow_data_captures, sent_windows, shifted_loss, window_shifts
from netgauge.operators.ordering import null_safe_key
from netgauge.operators.revision import KEY, SPAN, differing_rows, merged_packets, outdated_loss_windows, touched_packets
from netgauge.operators.throughput import LINK_KEY, link_throughput_windows, port_throughput_windows
from netgauge.plans.common import flows, table_path
from netgauge.plans.loss import PACKET_LOSS_WINDOWS_SQL
from netgauge.plans.storing import RESULTS, ingest_captures
from netgauge.plans.throughput import LINK_THROUGHPUT_WINDOWS_SQL, PORT_THROUGHPUT_WINDOWS_SQL
from netgauge.schema import DATA_STACK, DEFAULT_PACKET_GAP_NS, LOSS_WINDOW_NS, NS_PER_SECOND, THROUGHPUT_WINDOW_NS
from netgauge.session import materialize, new_work_dir
from netgauge.sinks.hourly import HourlyTables, Piece
from netgauge.sinks.tables import Target
from netgauge.sources.captures import read_captures

HOUR_NS = 3600 * NS_PER_SECOND
# Captures ingested by then make up the stored windows that the report starts from.
CUTOFF = dt.datetime(2026, 3, 2, 3, tzinfo=dt.timezone.utc)

SCHEMAS = {
    "packets": "ip_src string, ip_dst string, ip_id string, tcp_seq long, first_ns long, last_ns long, sent_ns long, received_ns long",
    **{metric: RESULTS[metric] for metric in ("loss", "port", "link")},
}
KEYS = {"loss": [*FLOW, "start_ns"], "port": ["eth_src", "start_ns"], "link": [*LINK_KEY, "start_ns"]}
FIGURES = {"loss": "loss_rate", "port": "bytes_per_s", "link": "bytes_per_s"}


def _write(tables: HourlyTables, run: int, rows: dict[str, DataFrame], hours: set[int] | None = None) -> dict[int, Piece]:
    """Write all tables' pieces of ``hours`` (of all hours with rows, if None) and return them with what they reach."""
    name, reach = tables.new_piece(run), []
    for table, df in rows.items():
        start = "first_ns" if table == "packets" else "start_ns"
        written = tables.write(table, name, df.withColumn("hour_ns", window_start(start, HOUR_NS)))
        # A loss window reaches as far as the range in which its data may be received.
        end = F.greatest("end_ns", F.col("end_ns") + F.col("shift_ns")) if table == "loss" else F.col("last_ns" if table == "packets" else "end_ns")
        reach.append(written.groupBy("hour_ns").agg(F.max(end).alias("reach_ns")))
    ends = reduce(DataFrame.union, reach).groupBy("hour_ns").agg(F.max("reach_ns").alias("reach_ns")).collect()
    return {h: Piece(name, h) for h in hours or ()} | {r.hour_ns: Piece(name, r.reach_ns) for r in ends}


def store_windows(captures: DataFrame, flows: DataFrame, tables: HourlyTables) -> None:
    """Fill empty tables with the loss, port and link windows of ``captures`` and the probe packets behind them."""
    packets = materialize(flow_packet_spans(captures, flows).select(*KEY, *SPAN))
    rows = {
        "packets": packets,
        "loss": data_loss_windows(materialize(flow_data_captures(captures, flows)), _delays(packets)),
        "port": port_throughput_windows(captures),
        "link": link_throughput_windows(captures),
    }
    tables.finish(0, _write(tables, 0, rows), _report(tables.spark, {}))


def _delays(packets: DataFrame) -> DataFrame:
    return packets.where("sent_ns IS NOT NULL").withColumn("delay_ns", F.col("received_ns") - F.col("sent_ns"))


def _report(spark: SparkSession, changed: dict[str, DataFrame]) -> DataFrame:
    """One row per window whose figure changed, whatever its metric."""
    none = "metric string, ip_src string, ip_dst string, eth_src string, eth_dst string, start_ns long, old_value double, new_value double"
    out = spark.createDataFrame([], none)
    for metric, rows in changed.items():
        new = F.col(FIGURES[metric])
        columns = [F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in ("ip_src", "ip_dst", "eth_src", "eth_dst")]
        moved = rows.where(~new.eqNullSafe(F.col("old_value")))
        out = out.union(moved.select(F.lit(metric), *columns, "start_ns", "old_value", new))
    return out


def _loss_now(
    spark: SparkSession, canonical: str, flows: DataFrame, tables: HourlyTables, pieces: dict[int, Piece], now: DataFrame, outdated: DataFrame
) -> DataFrame:
    """The loss of ``outdated`` windows, from the stored captures of the times they need; ``now`` has the revised packets."""
    first = outdated.agg(F.min("start_ns")).first()[0]
    if first is None:
        return spark.createDataFrame([], SCHEMAS["loss"])
    packets = tables.read("packets", SCHEMAS["packets"], {h: p for h, p in pieces.items() if p.reach_ns >= first}).drop("hour_ns")
    keys = now.select(null_safe_key(KEY).alias("_key")).distinct()
    others = packets.withColumn("_key", null_safe_key(KEY)).join(keys, "_key", "left_anti").drop("_key")
    shifts = window_shifts(_delays(others.unionByName(now)))
    shifted = materialize(outdated.join(shifts, KEYS["loss"], "left").withColumn("shift_ns", F.coalesce("shift_ns", F.lit(0))))
    span = shifted.agg(
        F.min(F.least("start_ns", F.col("start_ns") + F.col("shift_ns"))), F.max(F.greatest("start_ns", F.col("start_ns") + F.col("shift_ns")))
    ).first()
    captures = read_captures(spark, canonical, span[0] - 1, span[1] + LOSS_WINDOW_NS).where(F.col("protocols") == DATA_STACK)
    data = materialize(flow_data_captures(captures, flows))
    return shifted_loss(data, sent_windows(data).join(shifted, KEYS["loss"])).select(*LOSS_COLUMNS)


def _throughput_now(spark: SparkSession, canonical: str, late: DataFrame) -> dict[str, DataFrame]:
    """The port and link windows that hold ``late`` captures, from all stored captures of these windows."""
    first, last = late.agg(F.min("ts_ns"), F.max("ts_ns")).first()
    if first is None:
        return {m: spark.createDataFrame([], SCHEMAS[m]) for m in ("port", "link")}
    width = THROUGHPUT_WINDOW_NS
    captures = read_captures(spark, canonical, first - first % width - 1, last - last % width + width)

    def same_windows(key: list[str]) -> DataFrame:
        start = window_start("ts_ns", width).alias("start_ns")
        touched = late.select(*key[:-1], start).dropna().distinct()
        return captures.select("*", start).join(touched, key, "left_semi").drop("start_ns")

    return {"port": port_throughput_windows(same_windows(KEYS["port"])), "link": link_throughput_windows(same_windows(KEYS["link"]))}


def backfill_windows(
    spark: SparkSession, canonical: str, flows: DataFrame, tables: HourlyTables, run: int, ingested_after: dt.datetime, until_ns: int
) -> DataFrame:
    """Bring all stored windows that end by ``until_ns`` up to date with the captures ingested since the last run.

    Runs are numbered from 1, after ``store_windows``. Only windows that a late
    capture can change are computed again, from the stored captures of the
    times they need, and only hours with a changed row get a new piece. Returns
    the figures that changed: metric, the window's key, ``old_value`` (null for
    a new window) and ``new_value``. Run again, it finds nothing to change.
    """
    if tables.record(run) is not None:
        return tables.result()
    pieces = tables.record(run - 1)
    if pieces is None:
        raise RuntimeError(f"run {run - 1} has not finished")
    late = materialize(read_captures(spark, canonical).where(F.col("ingest_ts") > F.lit(ingested_after)).drop("capture_date"))
    first = late.agg(F.min("ts_ns")).first()[0]
    near = {h: p for h, p in pieces.items() if first is not None and p.reach_ns >= first - DEFAULT_PACKET_GAP_NS}

    grown = materialize(flow_packet_spans(late, flows).select(*KEY, *SPAN))
    before = materialize(touched_packets(tables.read("packets", SCHEMAS["packets"], near), grown))
    now = materialize(merged_packets(before.union(grown)).where(F.col("first_ns") < until_ns))
    gone, new = materialize(before.exceptAll(now)), materialize(now.exceptAll(before))

    late_data = materialize(flow_data_captures(late, flows))
    outdated = outdated_loss_windows(tables.read("loss", SCHEMAS["loss"], near), late_data, gone.union(new))
    outdated = materialize(outdated.where(F.col("start_ns") + LOSS_WINDOW_NS <= until_ns))
    closed = late.where(window_start("ts_ns", THROUGHPUT_WINDOW_NS) + THROUGHPUT_WINDOW_NS <= until_ns)
    figures = {"loss": _loss_now(spark, canonical, flows, tables, pieces, now, outdated), **_throughput_now(spark, canonical, closed)}

    changed, hours = {}, {r[0] for r in gone.union(new).select(window_start("first_ns", HOUR_NS)).distinct().collect()}
    for metric, rows in figures.items():
        rows = materialize(rows)
        touched = {r[0] for r in rows.select(window_start("start_ns", HOUR_NS)).distinct().collect()}
        stored = tables.read(metric, SCHEMAS[metric], {h: p for h, p in pieces.items() if h in touched})
        changed[metric] = materialize(differing_rows(rows, stored, KEYS[metric], FIGURES[metric]))
        hours |= {r[0] for r in changed[metric].select(window_start("start_ns", HOUR_NS)).distinct().collect()}

    if hours:
        old = {h: p for h, p in pieces.items() if h in hours}
        kept = tables.read("packets", SCHEMAS["packets"], old).drop("hour_ns").exceptAll(gone)
        revised = {"packets": kept.union(new)}
        for metric, rows in changed.items():
            stored = tables.read(metric, SCHEMAS[metric], old).drop("hour_ns")
            replaced = rows.select(null_safe_key(KEYS[metric]).alias("_key"))
            kept = stored.withColumn("_key", null_safe_key(KEYS[metric])).join(replaced, "_key", "left_anti").drop("_key")
            revised[metric] = kept.unionByName(rows.drop("old_value"))
        pieces = pieces | _write(tables, run, revised, hours)
    tables.finish(run, pieces, _report(spark, changed))
    return tables.result()


def late_capture_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loss, port and link figure that captures ingested after the cut-off changed, in windows that end by it."""
    work, catalog = new_work_dir(spark, "backfill"), flows(spark, data_dir)
    canonical = os.path.join(work, "captures")
    ingest_captures(spark, table_path(data_dir, "capture_log"), Target(canonical), Target(os.path.join(work, "quarantine")))
    tables = HourlyTables(spark, os.path.join(work, "windows"))
    known = F.coalesce(F.col("ingest_ts") <= F.lit(CUTOFF), F.lit(True))
    store_windows(read_captures(spark, canonical).where(known), catalog, tables)
    return backfill_windows(spark, canonical, catalog, tables, 1, CUTOFF, int(CUTOFF.timestamp()) * NS_PER_SECOND)


def _changed_sql(metric: str, sql: str) -> str:
    """Windows of ``sql`` whose figure differs from that over the captures ingested by the cut-off."""
    known = sql.replace("WHERE ts_ns IS NOT NULL)", f"WHERE ts_ns IS NOT NULL AND coalesce(ingest_ts <= TIMESTAMP '{CUTOFF:%Y-%m-%d %H:%M:%S}', true))", 1)
    columns = ", ".join(f"n.{c}" if c in KEYS[metric] else f"NULL AS {c}" for c in ("ip_src", "ip_dst", "eth_src", "eth_dst"))
    same = " AND ".join(f"n.{c} = o.{c}" for c in KEYS[metric])
    figure = FIGURES[metric]
    return f"""
SELECT '{metric}' AS metric, {columns}, n.start_ns, o.{figure} AS old_value, n.{figure} AS new_value
FROM ({sql}) n LEFT JOIN ({known}) o ON {same}
WHERE n.end_ns <= {int(CUTOFF.timestamp()) * NS_PER_SECOND} AND n.{figure} IS DISTINCT FROM o.{figure}
"""


LATE_CAPTURE_BACKFILL_SQL = " UNION ALL ".join(
    _changed_sql(metric, sql)
    for metric, sql in {"loss": PACKET_LOSS_WINDOWS_SQL, "port": PORT_THROUGHPUT_WINDOWS_SQL, "link": LINK_THROUGHPUT_WINDOWS_SQL}.items()
)
