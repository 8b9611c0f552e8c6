"""Streams fed in several files across restarts equal their batch jobs."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from netgauge.operators import delay, jitter, loss, packets, throughput
from netgauge.operators.ingest import canonical_captures
from netgauge.plans import streams
from netgauge.plans.streams import new_jitter_rows
from netgauge.sinks.tables import Target, append
from netgauge.sources.captures import read_raw_captures
from netgauge.schema import DATA_STACK, PROBE_STACK, RAW_CAPTURE_SCHEMA
from netgauge.streaming import jobs
from netgauge.streaming.loss import loss_batch_writer
from netgauge.streaming.source import raw_capture_stream, signal_end_of_input
from tests.helpers import raw_frame


def _split(src: str, dest: str, parts: int) -> list[str]:
    table = pq.read_table(src)
    os.makedirs(dest, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _feed(tmp, small, start):
    """Feed the capture table in three files with a restart after each, then end the input."""
    src, staged = os.path.join(tmp, "src"), os.path.join(tmp, "staged")
    pieces = _split(os.path.join(small, "capture_log.parquet"), staged, 3)
    os.makedirs(src)
    control = os.path.join(tmp, "control")
    for piece in pieces:
        os.link(piece, os.path.join(src, os.path.basename(piece)))
        start({"availableNow": True}, src, control).awaitTermination()
    signal_end_of_input(SparkSession.getActiveSession(), control)
    start({"availableNow": True}, src, control).awaitTermination()


def test_probe_delay_and_hop_streams_equal_batch(spark, small, scratch):
    flows = spark.read.parquet(os.path.join(small, "flow_catalog.parquet"))
    captures = canonical_captures(read_raw_captures(spark, os.path.join(small, "capture_log.parquet")))
    out, ck = Target(os.path.join(scratch, "delays")), os.path.join(scratch, "ck")
    _feed(os.path.join(scratch, "a"), small, lambda trig, src, ctl: jobs.start_probe_delay(spark, src, flows, out, ck, trig, ctl))
    got = spark.read.parquet(out.path).select(*delay.DELAY_COLUMNS)
    assert _rows(got) == _rows(delay.probe_delays(captures, flows))

    hops, ck2 = Target(os.path.join(scratch, "hops")), os.path.join(scratch, "ck2")
    _feed(os.path.join(scratch, "b"), small, lambda trig, src, ctl: jobs.start_hop_count(spark, src, hops, ck2, trig, ctl))
    assert _rows(spark.read.parquet(hops.path).drop("day")) == _rows(packets.probe_hop_count(captures))


def test_throughput_and_loss_streams_equal_batch(spark, small, scratch):
    flows = spark.read.parquet(os.path.join(small, "flow_catalog.parquet"))
    captures = canonical_captures(read_raw_captures(spark, os.path.join(small, "capture_log.parquet")))
    ports, ck = Target(os.path.join(scratch, "ports")), os.path.join(scratch, "ck")
    _feed(os.path.join(scratch, "a"), small, lambda trig, src, ctl: jobs.start_port_throughput(spark, src, ports, ck, trig, ctl))
    assert _rows(spark.read.parquet(ports.path).drop("day")) == _rows(throughput.port_throughput_windows(captures))

    lost, ck2, work = Target(os.path.join(scratch, "loss")), os.path.join(scratch, "ck2"), os.path.join(scratch, "work")
    _feed(os.path.join(scratch, "b"), small,
          lambda trig, src, ctl: jobs.start_packet_loss(spark, src, flows, work, lost, ck2, trig, ctl))
    expected = loss.packet_loss_windows(captures, flows, delay.probe_delays(captures, flows))
    assert _rows(spark.read.parquet(lost.path).select(*loss.LOSS_COLUMNS)) == _rows(expected)


def test_jitter_stream_pairs_across_batches_and_restarts(spark, small, scratch):
    src = os.path.join(scratch, "delays")
    _split(os.path.join(small, "delay_history.parquet"), src, 1)
    out, ck = Target(os.path.join(scratch, "jitter")), os.path.join(scratch, "ck")
    # A second delay file arrives after the first run, so pairs straddle micro-batches.
    table = pq.read_table(os.path.join(src, "part-0.parquet"))
    half = table.num_rows // 2 + 1
    pq.write_table(table.slice(0, half), os.path.join(src, "part-0.parquet"))
    # Cursors are fixed when the stream first starts, so keep the stored cursors inside the first file.
    first_ids = table.slice(0, half).column("id").to_pylist()
    stored = spark.read.parquet(os.path.join(small, "jitter_history.parquet")).where(F.col("handle_id") <= max(first_ids))
    jobs.start_stored_jitter(spark, src, stored, out, ck, {"availableNow": True}).awaitTermination()
    pq.write_table(table.slice(half), os.path.join(src, "part-1.parquet"))
    jobs.start_stored_jitter(spark, src, stored, out, ck, {"availableNow": True}).awaitTermination()
    full = spark.read.parquet(os.path.join(small, "delay_history.parquet"))
    assert _rows(spark.read.parquet(out.path)) == _rows(jitter.stored_jitter_resume(full, stored))


def test_delays_flow_into_jitter_across_restarts(spark, small, scratch):
    flows = spark.read.parquet(os.path.join(small, "flow_catalog.parquet"))
    history, jitters = (spark.read.parquet(os.path.join(small, f"{t}_history.parquet")) for t in ("delay", "jitter"))
    clock, cursors, got = dt.datetime(2026, 3, 3), jitter.jitter_cursors(history, jitters), []
    for name, feed in (("whole", None), ("pieces", _feed)):
        work = os.path.join(scratch, name)
        delays, jitter_table = Target(os.path.join(work, "delays")), Target(os.path.join(work, "jitter"))
        append(history, delays)
        append(jitters, jitter_table)

        def start(trigger, source, control):
            return jobs.start_delay_to_jitter(
                spark, source, flows, delays, jitter_table, work, os.path.join(work, "ck"), clock, trigger, control
            )

        if feed:
            feed(work, small, start)
        else:
            jobs.run_to_end(lambda trigger, control: start(trigger, os.path.join(small, "capture_log.parquet"), control), os.path.join(work, "ctl"))
        stored = spark.read.parquet(delays.path), spark.read.parquet(jitter_table.path)
        assert all(t.count() == t.select("id").distinct().count() for t in stored)
        got.append(_rows(new_jitter_rows(*stored, cursors)))
    assert got[0] == got[1] and len(got[0]) > len(_rows(jitter.stored_jitter_resume(history, jitters)))


def test_ingest_stream_across_restarts_keeps_each_document_once(spark, small, scratch):
    from netgauge.operators.ingest import capture_columns

    src = os.path.join(scratch, "src")
    pieces = _split(os.path.join(small, "capture_log.parquet"), os.path.join(scratch, "staged"), 3)
    os.makedirs(src)
    canonical = Target(os.path.join(scratch, "captures"), partition_by=("capture_date",))
    quarantine = Target(os.path.join(scratch, "quarantine"))
    ck = os.path.join(scratch, "ck")
    for piece in pieces:
        os.link(piece, os.path.join(src, os.path.basename(piece)))
        jobs.start_capture_ingest(spark, src, canonical, quarantine, ck, {"availableNow": True}).awaitTermination()
    # A restart with nothing new changes nothing.
    jobs.start_capture_ingest(spark, src, canonical, quarantine, ck, {"availableNow": True}).awaitTermination()
    raw = read_raw_captures(spark, os.path.join(small, "capture_log.parquet"))
    stored = capture_columns(spark.read.parquet(canonical.path))
    assert _rows(stored) == _rows(capture_columns(canonical_captures(raw)))
    assert spark.read.parquet(quarantine.path).count() == raw.dropDuplicates(["doc_id"]).count() - stored.count()


@pytest.mark.parametrize("start, whole, closes", [
    (jobs.start_link_throughput, streams.stream_link_throughput, True),
    (jobs.start_capture_rate, streams.stream_capture_rate, True),
    (jobs.start_route_convergence, streams.stream_route_convergence, False),
    (jobs.start_top_talkers, streams.stream_top_talkers, False),
])
def test_restarts_do_not_change_a_stream(spark, data_root, scratch, start, whole, closes):
    # The smallest folder has no finished convergence.
    small = os.path.join(data_root, "sf0.001" if closes else "sf0.01")
    out, ck = Target(os.path.join(scratch, "out")), os.path.join(scratch, "ck")
    _feed(os.path.join(scratch, "fed"), small, lambda trigger, src, control: start(
        spark, src, out, ck, trigger=trigger, **({"control_dir": control} if closes else {})
    ))
    expected, stored = whole(spark, small), spark.read.parquet(out.path)
    if not closes:
        # Every trigger stores its running result; the last one has seen all captures.
        stored = stored.where(F.col("batch_id") == stored.agg(F.max("batch_id")).first()[0])
    assert _rows(stored.select(expected.columns)) == _rows(expected) != []


def test_bounded_micro_batches_drain_to_the_batch_result(spark, small, scratch):
    src = os.path.join(scratch, "src")
    _split(os.path.join(small, "capture_log.parquet"), src, 3)
    captures = canonical_captures(read_raw_captures(spark, os.path.join(small, "capture_log.parquet")))
    hops, ck, control = Target(os.path.join(scratch, "hops")), os.path.join(scratch, "ck"), os.path.join(scratch, "control")
    query = jobs.start_hop_count(spark, src, hops, ck, {"availableNow": True}, control, max_files_per_trigger=1)
    query.awaitTermination()
    assert query.lastProgress is not None and query.lastProgress["batchId"] >= 2  # one file per micro-batch
    signal_end_of_input(spark, control)
    jobs.start_hop_count(spark, src, hops, ck, {"availableNow": True}, control, max_files_per_trigger=1).awaitTermination()
    assert _rows(spark.read.parquet(hops.path).drop("day")) == _rows(packets.probe_hop_count(captures))


def test_loss_waits_for_long_probe_packets(spark, scratch):
    """A probe packet whose captures follow each other for twenty minutes moves its window's receive range as far."""
    start, minutes = 1_772_409_600, 20
    chain = [dict(doc_id=f"p{i}", at=start + 0.9 * i, protocols=PROBE_STACK, ip_id="0x1") for i in range(minutes * 60 * 10 // 9)]
    chain[0]["eth_src"], chain[-1]["eth_dst"] = "s", "d"
    shift = chain[-1]["at"] - start
    data = [dict(doc_id=f"d{i}", at=start + 0.1 * i, protocols=DATA_STACK, ip_id=f"0x{i}", eth_src="s") for i in range(1, 5)]
    data += [dict(doc_id=f"r{i}", at=start + shift + 0.1 * i, protocols=DATA_STACK, ip_id=f"0x{i}", eth_dst="d") for i in range(1, 4)]
    data += [dict(doc_id="late", at=start + 3600.5, protocols=DATA_STACK, ip_id="0x9", eth_src="s")]
    rows = sorted(chain + data, key=lambda r: r["at"])
    raw = [
        {"eth_src": "m", "eth_dst": "n", "ip_src": "1", "ip_dst": "2", "tcp_seq": "1", "length": "60"}
        | {k: v for k, v in r.items() if k != "at"} | {"time_epoch": f"{r['at']:.6f}"}
        for r in rows
    ]
    flows = spark.createDataFrame([(1, "1", "2", "s", "d")], "flow_id long, ip_src string, ip_dst string, src_mac string, dst_mac string")
    lost = Target(os.path.join(scratch, "lost"))
    write = loss_batch_writer(
        flows, Target(os.path.join(scratch, "staging"), partition_by=("hour_ns",)), Target(os.path.join(scratch, "progress")),
        lost, watermark_ns=60 * 1_000_000_000,
    )
    pieces = [raw[:500], raw[500:1000], raw[1000:]]
    for number, piece in enumerate(pieces):
        write(raw_frame(spark, piece), number)
    signal_end_of_input(spark, os.path.join(scratch, "control"))
    write(spark.read.schema(RAW_CAPTURE_SCHEMA).parquet(os.path.join(scratch, "control", "*")), len(pieces))
    captures = canonical_captures(raw_frame(spark, raw))
    expected = _rows(loss.packet_loss_windows(captures, flows, delay.probe_delays(captures, flows)))
    assert _rows(spark.read.parquet(lost.path).select(*loss.LOSS_COLUMNS)) == expected
    assert [(r[5], r[6]) for r in expected] == [(4, 3), (1, 0)]


@pytest.mark.parametrize("start", [jobs.start_port_throughput, jobs.start_link_throughput])
def test_throughput_streams_hold_no_captures_in_memory(spark, small, scratch, start):
    source, out, ck = os.path.join(small, "capture_log.parquet"), Target(os.path.join(scratch, "out")), os.path.join(scratch, "ck")
    query = start(spark, source, out, ck, {"availableNow": True})
    query.awaitTermination()
    assert query.lastProgress["numInputRows"] > 0 and query.lastProgress["stateOperators"] == []


def test_micro_batches_are_written_with_the_settings_of_the_session(spark, small, scratch):
    names, seen = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled"), []
    raw = raw_capture_stream(spark, os.path.join(small, "capture_log.parquet"))

    def write(batch, batch_id):
        seen.append([batch.sparkSession.conf.get(n) for n in names])

    jobs._start(raw, write, os.path.join(scratch, "ck"), {"availableNow": True}).awaitTermination()
    assert seen == [[spark.conf.get(n) for n in names]]


def test_loss_stages_only_what_it_reads(spark, scratch):
    flows = spark.createDataFrame([(1, "1", "2", "s", "d")], "flow_id long, ip_src string, ip_dst string, src_mac string, dst_mac string")
    staging = Target(os.path.join(scratch, "staging"), partition_by=("hour_ns",))
    write = loss_batch_writer(flows, staging, Target(os.path.join(scratch, "progress")), Target(os.path.join(scratch, "lost")))
    data = dict(protocols=DATA_STACK, ip_src="1", ip_dst="2", eth_src="s", eth_dst="n", time_epoch="1772409600.5", length="60")
    write(raw_frame(spark, [data | {"doc_id": "a"}, data | {"doc_id": "b", "protocols": "arp"}]), 0)
    stored = spark.read.parquet(staging.path)
    assert "length" not in stored.columns and [r.doc_id for r in stored.collect()] == ["a"]
