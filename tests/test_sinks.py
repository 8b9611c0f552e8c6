"""Sinks and storing jobs: replays add nothing, missing inputs read as empty, snapshots never overwrite."""

import datetime as dt
import os

from pyspark.sql import functions as F

from netgauge.operators import keyed
from netgauge.operators import jitter
from netgauge.plans import storing
from netgauge.schema import CAPTURE_COLUMNS
from netgauge.sinks.snapshots import latest_snapshot, upsert_documents
from netgauge.sinks.tables import Target, insert_if_absent, read_target
from netgauge.sources.captures import read_raw_captures
from tests.helpers import raw_frame


def test_insert_if_absent_is_replay_safe_with_null_keys(spark, scratch):
    target = Target(os.path.join(scratch, "t"))
    batch = spark.createDataFrame([("a", None, 1), ("a", None, 1), ("b", 2, 3)], "k string, s long, v long")
    insert_if_absent(batch, target, ["k", "s"])
    insert_if_absent(batch, target, ["k", "s"])
    assert sorted(map(tuple, read_target(spark, target).collect()), key=repr) == [("a", None, 1), ("b", 2, 3)]


def test_missing_capture_path_reads_as_empty(spark, scratch):
    df = read_raw_captures(spark, os.path.join(scratch, "absent"))
    assert df.count() == 0 and len(df.columns) == 14


def test_ingest_job_twice_changes_nothing(spark, scratch):
    src = os.path.join(scratch, "raw")
    raw_frame(spark, [
        dict(doc_id="a", time_epoch="1772409600.5", protocols="eth:ethertype:ip:tcp", eth_src="AA:BB:CC:DD:EE:FF", eth_dst="x"),
        dict(doc_id="a", time_epoch="1772409600.5", protocols="eth:ethertype:ip:tcp", eth_src="AA:BB:CC:DD:EE:FF", eth_dst="x"),
        dict(doc_id="b", time_epoch="NaN", protocols="eth:ethertype:arp", eth_src="x", eth_dst="y"),
        dict(doc_id="c", time_epoch="1772496000.000001", protocols="eth:ethertype:arp", eth_src="x", eth_dst="y",
             src_ip="10.0.0.1", protocol_type="ARP"),
    ]).write.parquet(src)
    canonical, quarantine = Target(os.path.join(scratch, "captures")), Target(os.path.join(scratch, "quarantine"))
    for _ in range(2):
        storing.ingest_captures(spark, src, canonical, quarantine)
    rows = spark.read.parquet(canonical.path)
    assert sorted(r["doc_id"] for r in rows.collect()) == ["a", "c"]
    assert {r["capture_date"] for r in rows.collect()} == {dt.date(2026, 3, 2), dt.date(2026, 3, 3)}
    a = rows.where(F.col("doc_id") == "a").select(*CAPTURE_COLUMNS).first()
    assert a["ts_ns"] == 1_772_409_600_500_000_000 and a["eth_src"] == "aa:bb:cc:dd:ee:ff"
    c = rows.where(F.col("doc_id") == "c").first()
    assert c["ip_src"] == "10.0.0.1" and c["protocol_type"] == "ARP"
    q = spark.read.parquet(quarantine.path).collect()
    assert [(r["doc_id"], r["reason"]) for r in q] == [("b", "time_epoch is not a plain decimal number")]


def test_keyed_snapshots_last_write_wins_and_replay_changes_nothing(spark, scratch):
    # Names and values are made up for the test.
    writes = spark.createDataFrame(
        [(1, 1, "Xiao", "男", 30), (2, 1, "xiao", "女", 31), (3, 1, "Xiao", "女", None), (4, 2, "Xiao ", "M", 5),
         (5, 2, "Xiao", "男", 33), (6, 2, "李", " 男", 40)],
        "write_id long, batch_no long, name string, sex string, age int",
    )
    root = os.path.join(scratch, "store")
    first_batch, second_batch = writes.where("batch_no = 1"), writes.where("batch_no = 2")
    assert upsert_documents(spark, first_batch, root) == 1
    assert upsert_documents(spark, second_batch, root) == 2
    _, store = latest_snapshot(spark, root)
    final = sorted(map(tuple, store.select("name", "sex", "age").collect()))
    assert final == [("Xiao", "男", 33), ("Xiao ", "M", 5), ("xiao", "女", 31), ("李", " 男", 40)]
    upsert_documents(spark, first_batch, root)
    _, again = latest_snapshot(spark, root)
    assert sorted(map(tuple, again.select("name", "sex", "age").collect())) == final
    assert [r["name"] for r in keyed.documents_with_sex(again, "男").collect()] == ["Xiao"]
    assert spark.read.parquet(root).where("snapshot = 1").count() == 2


def test_jitter_store_resumes_from_its_own_cursor(spark, scratch):
    delays = spark.createDataFrame(
        [(1, "a", "b", 10), (2, "a", "b", 15), (3, "a", "b", 0), (4, "a", "b", 7), (5, "a", "b", 9), (6, "a", "b", 8), (7, "a", "b", 1)],
        "id long, star_port string, end_port string, delay long",
    )
    target = Target(os.path.join(scratch, "jitter"))
    clock = dt.datetime(2026, 3, 2, 12, 0, 0)
    storing.store_jitter(delays.where("id <= 4"), target, clock)
    stored = sorted((r["id"], r["handle_id"], r["jitter"]) for r in spark.read.parquet(target.path).collect())
    assert stored == [(1, 2, 5), (2, 4, 7)]
    storing.store_jitter(delays, target, clock)
    storing.store_jitter(delays, target, clock)
    stored = sorted((r["id"], r["handle_id"], r["jitter"]) for r in spark.read.parquet(target.path).collect())
    # past cursor 4 the pair (5, 6) gives 8 - 9; row 7 waits for a partner
    assert stored == [(1, 2, 5), (2, 4, 7), (3, 6, -1)]


def test_delays_and_jitter_continue_each_other(spark, scratch):
    """Two rounds of storing delays and resuming jitter; a third over the same delays adds nothing."""
    clock = dt.datetime(2026, 3, 2, 12, 0, 0)
    delays, jitters = Target(os.path.join(scratch, "delays")), Target(os.path.join(scratch, "jitters"))
    schema = "ip_src string, ip_dst string, ip_id string, tcp_seq long, sent_ns long, delay_ns long"
    first = [("a", "b", "0x1", 1, 100, 10), ("a", "b", "0x2", None, 200, 14), ("a", "b", "0x3", 3, 300, 20), ("a", "b", "0x4", 4, 400, None)]
    more = first + [("a", "b", "0x5", 5, 500, 26), ("a", "b", "0x5", 5, 900, 99)]
    found = []
    for rows in (first, more, more):
        storing.store_new_delays(spark.createDataFrame(rows, schema), delays, clock)
        new = storing.store_jitter(spark.read.parquet(delays.path), jitters, clock)
        found.append([(r["handle_id"], r["jitter_ns"]) for r in new.collect()])
    assert found == [[(2, 4)], [(4, 6)], []]
    assert sorted(r["id"] for r in spark.read.parquet(delays.path).collect()) == [1, 2, 3, 4]
    assert jitter.latest_stored_jitter(spark.read.parquet(jitters.path)).first()["handle_id"] == 4


def test_time_keyed_stores_partition_by_day_and_replay_safely(spark, scratch):
    from netgauge.operators.ingest import canonical_captures
    from netgauge.operators.throughput import port_throughput_windows

    rows = [dict(doc_id=f"p{i}", time_epoch=f"{1772409600 + i * 43200}.25", protocols="eth:ethertype:arp",
                 eth_src="aa:00:00:00:00:01", eth_dst="ff:ff:ff:ff:ff:ff", length="42") for i in range(5)]
    captures = canonical_captures(raw_frame(spark, rows))
    target = Target(os.path.join(scratch, "ports"))
    storing.store_port_throughput(captures, target)
    storing.store_port_throughput(captures, target)
    stored = spark.read.parquet(target.path)
    assert stored.select("day").distinct().count() == 3
    assert sorted(map(tuple, stored.drop("day").collect())) == sorted(map(tuple, port_throughput_windows(captures).collect()))
