"""Edge cases of the metric definitions, on small inputs built here."""

from netgauge.operators import delay, loss, packets, routing, selection
from netgauge.operators.ingest import canonical_captures, typed_captures
from netgauge.schema import DATA_STACK, OSPF_STACK, PROBE_STACK
from tests.helpers import epoch_text, raw_frame

S, R, D = "02:00:00:00:0a:01", "02:00:00:00:0c:01", "02:00:00:00:0b:01"
T0 = 1_700_000_000 * 1_000_000_000
MS = 1_000_000


def _flows(spark):
    return spark.createDataFrame([(1, "192.0.2.1", "198.51.100.1", S, D)],
                                 "flow_id long, ip_src string, ip_dst string, src_mac string, dst_mac string")


def _cap(n, ms, stack, src, dst, ip_id=1, length="100", **extra):
    return dict(doc_id=f"e{n}", time_epoch=epoch_text(T0 + round(ms * MS)), protocols=stack, eth_src=src, eth_dst=dst,
                ip_src="192.0.2.1", ip_dst="198.51.100.1", ip_id=f"0x{ip_id:08x}", tcp_seq="7", length=length, **extra)


def test_more_received_than_sent_gives_a_negative_rate(spark):
    rows = [_cap(1, 100, DATA_STACK, S, D, 1)] + [_cap(10 + i, 200 + i, DATA_STACK, R, D, 2 + i) for i in range(3)]
    c = canonical_captures(raw_frame(spark, rows))
    zero = spark.createDataFrame([], "ip_src string, ip_dst string, delay_ns long")
    got = loss.packet_loss_flow_shift(c, _flows(spark), zero).collect()
    assert [(r["sent"], r["received"], r["loss_rate"]) for r in got] == [(1, 4, -3.0)]


def test_a_shift_longer_than_the_window_is_exact(spark):
    # one sent capture in second 0; received captures 5.2 s and 6.2 s later
    rows = [_cap(1, 100, DATA_STACK, S, R, 1), _cap(2, 5300, DATA_STACK, R, D, 1), _cap(3, 6300, DATA_STACK, R, D, 2)]
    c = canonical_captures(raw_frame(spark, rows))
    shift = spark.createDataFrame([("192.0.2.1", "198.51.100.1", 5_200 * MS)], "ip_src string, ip_dst string, delay_ns long")
    got = loss.packet_loss_flow_shift(c, _flows(spark), shift).collect()
    # the shifted range [5.2 s, 6.2 s) holds the capture at 5.3 s only
    assert [(r["start_ns"], r["sent"], r["received"]) for r in got] == [(T0, 1, 1)]


def test_ospf_database_description_without_acknowledgment_gives_no_row(spark):
    rows = [dict(doc_id="o1", time_epoch="1700000000.1", protocols=OSPF_STACK, eth_src=R, eth_dst=S, ospf_type="2")]
    assert routing.route_convergence(canonical_captures(raw_frame(spark, rows))).count() == 0


def test_probe_seen_three_times_has_one_hop_and_reused_key_is_two_packets(spark):
    rows = [_cap(1, 0, PROBE_STACK, S, R), _cap(2, 1, PROBE_STACK, S, R), _cap(3, 5, PROBE_STACK, R, D),
            _cap(4, 5000, PROBE_STACK, S, R)]
    hops = packets.probe_hop_count(canonical_captures(raw_frame(spark, rows))).orderBy("first_ns").collect()
    assert [(r["first_ns"] - T0, r["hops"]) for r in hops] == [(0, 1), (5000 * MS, 0)]


def test_null_field_stays_under_an_exclusion_filter(spark):
    rows = [dict(doc_id="a", ip_src="172.16.0.11", eth_src=S, eth_dst=R), dict(doc_id="b", ip_src=None, eth_src=S, eth_dst=R),
            dict(doc_id="c", ip_src="172.16.0.12", eth_src=S, eth_dst=R)]
    kept = selection.filter_none_of(typed_captures(raw_frame(spark, rows)), ip_src="172.16.0.11")
    assert sorted(r["doc_id"] for r in kept.collect()) == ["b", "c"]


def test_unreceived_probe_keeps_a_null_delay_and_negative_delays_stay(spark):
    rows = [_cap(1, 0, PROBE_STACK, S, R, 1), _cap(2, 10, PROBE_STACK, S, R, 2), _cap(3, 9, PROBE_STACK, R, D, 2)]
    got = {r["ip_id"]: r["delay_ns"] for r in delay.probe_delays(canonical_captures(raw_frame(spark, rows)), _flows(spark)).collect()}
    assert got == {"0x00000001": None, "0x00000002": -MS}


def test_convergence_episodes_split_only_after_more_than_sixty_seconds(spark):
    # (type, seconds): a gap of exactly 60 s stays in the episode, 60 s and 1 ns does not
    events = [(2, 0.0), (5, 10.0), (3, 70.0), (1, 100.0), (2, 130.000000001), (5, 135.0), (4, 300.0)]
    rows = [dict(doc_id=f"o{i}", time_epoch=epoch_text(T0 + round(sec * 1e9)), protocols=OSPF_STACK, eth_src=R,
                 eth_dst="01:00:5e:00:00:05", ospf_type=str(kind)) for i, (kind, sec) in enumerate(events)]
    got = routing.convergence_episodes(canonical_captures(raw_frame(spark, rows))).orderBy("first_ns").collect()
    assert [(r["first_ns"] - T0, r["convergence_ns"], r["messages"]) for r in got] == [
        (0, 10_000_000_000, 3),
        (130_000_000_001, 4_999_999_999, 2),
    ]
