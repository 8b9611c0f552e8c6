"""Reports without a SQL statement of their result: approximate counts, topology, quality."""

import random

from pyspark.sql import functions as F

from netgauge.operators import quality, reports, topology
from netgauge.operators.ingest import canonical_captures, typed_captures
from tests.helpers import raw_frame


def _captures(spark, rows):
    return canonical_captures(raw_frame(spark, rows))


def test_distinct_packets_per_port_exact_when_small_and_close_when_large(spark):
    rows = []
    n = 0
    for mac, distinct, repeats in [("aa:00:00:00:00:01", 7, 3), ("aa:00:00:00:00:02", 100, 2), ("aa:00:00:00:00:03", 5000, 1)]:
        for i in range(distinct):
            for _ in range(repeats):
                n += 1
                rows.append(dict(doc_id=f"d{n}", time_epoch=f"1700000000.{n:09d}", protocols="eth:ethertype:ip:tcp",
                                 eth_src=mac, eth_dst="bb:00:00:00:00:01", ip_src="10.0.0.1", ip_dst="10.0.0.2",
                                 ip_id=f"0x{i:08x}", tcp_seq=None if i % 5 == 0 else str(i)))
    got = {r["eth_src"]: r for r in reports.distinct_packets_per_port_approx(_captures(spark, rows)).collect()}
    assert got["aa:00:00:00:00:01"]["approx_packets"] == 7
    assert got["aa:00:00:00:00:02"]["approx_packets"] == 100
    assert got["aa:00:00:00:00:02"]["captures"] == 200
    assert abs(got["aa:00:00:00:00:03"]["approx_packets"] - 5000) <= 250


def test_topology_matches_union_find(spark):
    rnd = random.Random(5)
    macs = [f"0a:00:00:00:00:{i:02x}" for i in range(40)]
    rows, n = [], 0
    edges = []
    for _ in range(45):
        a, b = rnd.sample(macs[:30], 2)
        edges.append((a, b))
    edges.append((macs[35], "ff:ff:ff:ff:ff:ff"))
    edges.append((macs[36], "01:00:5e:00:00:05"))
    edges.append((macs[37].upper(), macs[38]))
    for a, b in edges:
        n += 1
        rows.append(dict(doc_id=f"d{n}", time_epoch=None if n % 7 == 0 else f"1700000000.{n}", protocols="eth:ethertype:arp",
                         eth_src=a, eth_dst=b))
    segments = topology.topology_segments(typed_captures(raw_frame(spark, rows)))
    got = {r["mac"]: (r["segment"], r["segment_size"]) for r in segments.collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    nodes = set()
    for a, b in edges:
        a, b = a.lower(), b.lower()
        nodes.add(a)
        if b != "ff:ff:ff:ff:ff:ff" and not b.startswith("01:00:5e:"):
            nodes.add(b)
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for m in nodes:
        groups.setdefault(find(m), []).append(m)
    expected = {m: (min(g), len(g)) for g in groups.values() for m in g}
    assert got == expected


def test_quality_report_counts_missing_and_unreadable(spark):
    rows = [
        dict(doc_id="a", time_epoch="1700000000.5", length="60", tcp_seq="1", ospf_type=None, ingest_time="2026-03-02T00:00:00.000Z"),
        dict(doc_id="a", time_epoch="1700000000.5", length="60", tcp_seq="1", ospf_type=None, ingest_time="2026-03-02T00:00:00.000Z"),
        dict(doc_id="b", time_epoch="x", length="6O", tcp_seq=None, ospf_type="2", ingest_time="yesterday"),
        dict(doc_id="c", time_epoch=None, length=None, tcp_seq="12.5", ospf_type="two", ingest_time=None),
    ]
    got = {r["field"]: (r["rows"], r["missing"], r["unreadable"]) for r in quality.capture_quality_report(raw_frame(spark, rows)).collect()}
    assert len(got) == 14
    assert got["time_epoch"] == (4, 1, 1)
    assert got["length"] == (4, 1, 1)
    assert got["tcp_seq"] == (4, 1, 1)
    assert got["ospf_type"] == (4, 2, 1)
    assert got["ingest_time"] == (4, 1, 1)
    assert got["protocols"] == (4, 4, 0)


def test_duplicate_report_detects_disagreeing_copies(spark):
    rows = [dict(doc_id="a", length="1"), dict(doc_id="a", length="1"), dict(doc_id="b", length="1"),
            dict(doc_id="b", length=None), dict(doc_id="c")]
    got = {r["doc_id"]: (r["copies"], r["identical"]) for r in quality.duplicate_document_report(raw_frame(spark, rows)).collect()}
    assert got == {"a": (2, True), "b": (2, False)}


def test_approx_quantiles_stay_within_rank_tolerance(spark):
    rnd = random.Random(2)
    vals = [rnd.randint(1_000_000, 9_000_000) for _ in range(5000)]
    df = spark.createDataFrame([("10.0.0.1", "10.0.0.2", v) for v in vals], "ip_src string, ip_dst string, delay_ns long")
    got = reports.flow_delay_quantiles_approx(df).first()
    s = sorted(vals)
    n = len(s)
    for name, p in [("p50_ns", 0.5), ("p90_ns", 0.9), ("p99_ns", 0.99)]:
        target = -(-int(p * 100) * n // 100)
        tol = -(-n // 100)
        allowed = set(s[max(0, target - tol - 1): target + tol])
        assert got[name] in allowed
    assert got["n"] == n
    assert df.where(F.col("delay_ns").isNull()).count() == 0


def test_delay_histogram_partitions_each_flow(spark):
    rnd = random.Random(9)
    rows = [("10.0.0.1", "10.0.0.2", v) for v in [rnd.randint(1, 50_000_000) for _ in range(2000)]]
    rows += [("10.0.0.1", "10.0.0.2", v) for v in (0, 0, -5, -1_700_000_000_000_000_000)]
    rows += [("10.0.0.3", "10.0.0.4", None), ("10.0.0.3", "10.0.0.4", 7)]
    df = spark.createDataFrame(rows, "ip_src string, ip_dst string, delay_ns long")
    hist = reports.flow_delay_histogram(df).collect()
    for flow in [("10.0.0.1", "10.0.0.2"), ("10.0.0.3", "10.0.0.4")]:
        mine = sorted((r["bucket"], r["delays"], r["min_ns"], r["max_ns"], r["share"]) for r in hist if (r["ip_src"], r["ip_dst"]) == flow)
        values = sorted(v for s, d, v in rows if (s, d) == flow and v is not None)
        assert sum(m[1] for m in mine) == len(values)
        assert abs(sum(m[4] for m in mine) - 1.0) < 1e-9
        # buckets cover disjoint, increasing value ranges
        for (_, _, _, hi), (_, _, lo, _) in zip([m[:4] for m in mine], [m[:4] for m in mine[1:]]):
            assert hi < lo
        for b, n, lo, hi, _ in mine:
            if lo > 100:
                assert hi / lo < 2 ** (1 / 8) * 1.0001
    assert reports.flow_delay_histogram(df.where("delay_ns IS NULL")).count() == 0
