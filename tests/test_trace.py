"""A hand-worked trace: one flow S -> R -> D, expected values worked out by hand."""

import pytest
from pyspark.sql import functions as F

from netgauge.operators import delay, jitter, loss, packets, routing, throughput
from netgauge.operators.ingest import canonical_captures
from netgauge.schema import DATA_STACK, OSPF_STACK, PROBE_STACK
from tests.helpers import BASE_SECOND, epoch_text, raw_frame

S, R, D = "02:00:00:00:0a:01", "02:00:00:00:0c:01", "02:00:00:00:0b:01"
SRC, DST = "192.0.2.1", "198.51.100.1"
MS = 1_000_000
T0 = BASE_SECOND * 1_000_000_000


def at(ms: float) -> int:
    return T0 + round(ms * MS)


# (ip_id, stack, length, captures S->R in ms, captures R->D in ms)
PACKETS = [
    (1, "tcp", 66, [100, 101], [109, 110.000001]),
    (2, "tcp", 66, [200, 201], [213, 214]),
    (3, "tcp", 66, [300, 301], [311, 312]),
    (4, "tcp", 66, [400, 401], [408, 409]),
    (5, "tcp", 66, [450, 451], []),
    (6, "tcp:data", 1000, [500, 501], [509, 510]),
    (7, "tcp:data", 1000, [600, 601], []),
    (8, "tcp:data", 1000, [700, 701], [709]),
    (9, "tcp:data", 1000, [995, 996], [1004, 1005]),
]
OSPF = [(1, 0), (2, 2000), (2, 2100), (4, 2500), (5, 3000), (5, 4250.000001)]


@pytest.fixture(scope="module")
def captures(spark):
    rows, n = [], 0
    for ip_id, stack, length, first, second in PACKETS:
        for hop, times in ((S, first), ((R, D), second)):
            src, dst = (S, R) if hop == S else hop
            for ms in times:
                n += 1
                rows.append(dict(
                    doc_id=f"d{n}", time_epoch=epoch_text(at(ms)), protocols=f"eth:ethertype:ip:{stack}",
                    eth_src=src.upper() if n % 3 == 0 else src, eth_dst=dst, ip_src=SRC, ip_dst=DST,
                    ip_id=f"0x{ip_id:08x}", tcp_seq=str(100 * ip_id), length=str(length),
                ))
    for kind, ms in OSPF:
        n += 1
        rows.append(dict(doc_id=f"d{n}", time_epoch=epoch_text(at(ms)), protocols=OSPF_STACK, eth_src=R,
                         eth_dst="01:00:5e:00:00:05", ip_src="10.9.9.9", ip_dst="224.0.0.5",
                         ip_id="0x00000000", length="90", ospf_type=str(kind)))
    rows.append(dict(rows[0]))  # a repeated document counts once
    return canonical_captures(raw_frame(spark, rows)).cache()


@pytest.fixture(scope="module")
def flows(spark):
    return spark.createDataFrame([(1, SRC, DST, S.upper(), D)], "flow_id long, ip_src string, ip_dst string, src_mac string, dst_mac string")


def test_stacks_are_as_named(captures):
    stacks = {r[0] for r in captures.select("protocols").distinct().collect()}
    assert stacks == {PROBE_STACK, DATA_STACK, OSPF_STACK}


def test_delays(captures, flows):
    d = delay.probe_delays(captures, flows).orderBy("sent_ns").collect()
    assert [r["delay_ns"] for r in d] == [10_000_001, 14_000_000, 12_000_000, 9_000_000, None]
    first = delay.first_probe_delay(delay.probe_delays(captures, flows)).collect()
    assert [(r["ip_id"], r["delay_ns"]) for r in first] == [("0x00000001", 10_000_001)]


def test_jitter(captures, flows):
    d = delay.probe_delays(captures, flows)
    assert sorted((r["seq"], r["jitter_ns"]) for r in jitter.jitter_pairs(d).collect()) == [(2, 3_999_999), (4, -3_000_000)]
    assert sorted((r["seq"], r["jitter_ns"]) for r in jitter.jitter_adjacent(d).collect()) == [
        (2, 3_999_999), (3, -2_000_000), (4, -3_000_000)]


def test_loss_with_and_without_shift(captures, flows):
    shifted = loss.packet_loss_windows(captures, flows, delay.probe_delays(captures, flows)).collect()
    assert [(r["sent"], r["received"], r["loss_rate"], r["shift_ns"]) for r in shifted] == [(8, 5, 0.375, 10_000_001)]
    zero = flows.sparkSession.createDataFrame([(SRC, DST, 0)], "ip_src string, ip_dst string, delay_ns long")
    plain = loss.packet_loss_flow_shift(captures, flows, zero).collect()
    assert [(r["sent"], r["received"], r["loss_rate"]) for r in plain] == [(8, 3, 0.625)]


def test_port_throughput_open_span_and_tumbling_window(captures):
    span = throughput.port_throughput_span(captures, at(500), at(1000)).where(F.col("eth_src") == S).collect()
    assert [(r["total_bytes"], r["bytes_per_s"]) for r in span] == [(7000, 14000.0)]
    win = throughput.port_throughput_windows(captures).where((F.col("eth_src") == S) & (F.col("start_ns") == at(500))).collect()
    assert [(r["total_bytes"], r["bytes_per_s"]) for r in win] == [(8000, 16000.0)]


def test_link_throughput_open_span(captures):
    span = throughput.link_throughput_span(captures, at(500), at(1000)).where(
        (F.col("eth_src") == R) & (F.col("eth_dst") == D)).collect()
    assert [(r["total_bytes"], r["bytes_per_s"]) for r in span] == [(3000, 6000.0)]


def test_hop_counts(captures):
    hops = packets.probe_hop_count(captures).orderBy("first_ns").collect()
    assert [r["hops"] for r in hops] == [2, 2, 2, 2, 1]


def test_route_convergence(captures):
    assert [r["convergence_ns"] for r in routing.route_convergence(captures).collect()] == [2_250_000_001]
