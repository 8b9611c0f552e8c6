"""Small generic operators: grouped aggregates, first packet per flow, document scans and sorts."""

import json
import os

from netgauge.operators import aggregates, delay, selection
from netgauge.operators.ingest import canonical_captures
from netgauge.sources.tables import scan_documents
from tests.helpers import raw_frame

ROWS = [
    dict(doc_id="a", time_epoch="1700000000.3", protocols="eth:ethertype:ip:tcp", eth_src="02:00:00:00:0a:01",
         eth_dst="02:00:00:00:0c:01", ip_src="192.0.2.1", ip_dst="198.51.100.1", ip_id="0x00000001", length="66"),
    dict(doc_id="b", time_epoch="1700000000.1", protocols="eth:ethertype:ip:tcp", eth_src="02:00:00:00:0A:01",
         eth_dst="02:00:00:00:0c:01", ip_src="192.0.2.1", ip_dst="198.51.100.1", ip_id="0x00000002", length=None),
    dict(doc_id="c", time_epoch="1700000000.1", protocols="eth:ethertype:ip:tcp", eth_src="02:00:00:00:0c:01",
         eth_dst="02:00:00:00:0b:01", ip_src="192.0.2.1", ip_dst="198.51.100.1", ip_id="0x00000002", length="66"),
    dict(doc_id="d", time_epoch="bad", protocols="eth:ethertype:ip:tcp", eth_src="02:00:00:00:0a:01",
         eth_dst="02:00:00:00:0c:01", ip_src="192.0.2.1", ip_dst="198.51.100.1", length="10"),
]


def test_grouped_aggregates(spark):
    c = canonical_captures(raw_frame(spark, ROWS))
    assert {(r[0], r[1]) for r in aggregates.capture_count(c, ["eth_src"]).collect()} == {
        ("02:00:00:00:0a:01", 2), ("02:00:00:00:0c:01", 1)}
    assert {(r[0], r[1]) for r in aggregates.byte_total(c, ["eth_src"]).collect()} == {
        ("02:00:00:00:0a:01", 66), ("02:00:00:00:0c:01", 66)}
    seen = {r[0]: (r[1], r[2]) for r in aggregates.first_last_seen(c, ["eth_src"]).collect()}
    assert seen["02:00:00:00:0a:01"] == (1_700_000_000_100_000_000, 1_700_000_000_300_000_000)


def test_first_packet_per_flow(spark):
    c = canonical_captures(raw_frame(spark, ROWS))
    flows = spark.createDataFrame([(1, "192.0.2.1", "198.51.100.1", "02:00:00:00:0A:01", "02:00:00:00:0B:01")],
                                  "flow_id long, ip_src string, ip_dst string, src_mac string, dst_mac string")
    first = delay.first_packet_per_flow(c, flows).collect()
    assert [(r["doc_id"], r["ts_ns"]) for r in first] == [("b", 1_700_000_000_100_000_000)]


def test_scan_and_sort_documents(spark, scratch):
    path = os.path.join(scratch, "docs.json")
    with open(path, "w") as fh:
        for name, sex, age in [("b", "女", 3), ("a", "男", 1), ("c", "男", None)]:
            fh.write(json.dumps({"name": name, "sex": sex, "age": age}, ensure_ascii=False) + "\n")
    docs = scan_documents(spark, path, where="sex = '男'")
    assert [r["name"] for r in selection.sort_documents(docs, "name").collect()] == ["a", "c"]
    assert selection.first_n(docs, 1, ["name"]).first()["rank"] == 1


def test_broadcast_only_below_the_checked_bound(spark):
    from netgauge.operators.joins import broadcast_if_small

    small = spark.range(5)
    large = spark.range(11)
    assert broadcast_if_small(small, max_rows=10) is not small  # hinted copy
    assert broadcast_if_small(large, max_rows=10) is large  # left to the planner's shuffle join
    joined = spark.range(100).join(broadcast_if_small(small, max_rows=10), "id")
    assert "Broadcast" in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 5
