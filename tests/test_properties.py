"""Delays and hop counts on random captures equal a plain-Python computation, whatever the row order and partitioning."""

import random

import pytest

from netgauge.operators import delay, packets
from netgauge.operators.ingest import canonical_captures
from netgauge.schema import RAW_CAPTURE_FIELDS, RAW_CAPTURE_SCHEMA
from tests.helpers import epoch_text

GAP = 1_000_000_000
MACS = ["02:00:00:00:00:0a", "02:00:00:00:00:0b", "02:00:00:00:00:0c", "02:00:00:00:00:0d"]
FLOWS = [(1, "10.0.0.1", "10.0.0.2", MACS[0].upper(), MACS[1]), (2, "10.0.0.3", "10.0.0.2", MACS[2], MACS[3].upper())]


def _random_captures(rnd: random.Random) -> list[dict]:
    rows, base = [], 1_772_409_600 * GAP
    for n in range(400):
        ip_src, ip_dst = rnd.choice([("10.0.0.1", "10.0.0.2"), ("10.0.0.3", "10.0.0.2"), ("10.0.0.9", "10.0.0.2"), (None, "10.0.0.2")])
        t = base + rnd.choice([0, 1, 2, 3]) * 2 * GAP + rnd.randint(0, 1_500_000_000)
        rows.append(dict(
            doc_id=f"r{n}", time_epoch=epoch_text(t) if n % 50 else "junk",
            protocols=rnd.choice(["eth:ethertype:ip:tcp"] * 4 + ["eth:ethertype:ip:tcp:data"]),
            eth_src=rnd.choice(MACS).upper() if n % 3 == 0 else rnd.choice(MACS), eth_dst=rnd.choice(MACS),
            ip_src=ip_src, ip_dst=ip_dst, ip_id=rnd.choice(["0x00000000", "0x00000001", None]),
            tcp_seq=rnd.choice(["5", None]), length="60",
        ))
    rows += [dict(r) for r in rnd.sample(rows, 20)]  # repeated documents
    rnd.shuffle(rows)
    return rows


def _packets(rows):
    seen, by_key = set(), {}
    for r in rows:
        if r["doc_id"] in seen or r["protocols"] != "eth:ethertype:ip:tcp" or r["time_epoch"] == "junk":
            continue
        seen.add(r["doc_id"])
        whole, frac = r["time_epoch"].split(".")
        ts = int(whole) * GAP + int(frac)
        key = (r["ip_src"], r["ip_dst"], r["ip_id"], None if r["tcp_seq"] is None else int(r["tcp_seq"]))
        by_key.setdefault(key, []).append((ts, r["eth_src"].lower(), r["eth_dst"].lower()))
    out = []
    for key, caps in by_key.items():
        caps.sort()
        current = [caps[0]]
        for c in caps[1:]:
            if c[0] - current[-1][0] > GAP:
                out.append((key, current))
                current = []
            current.append(c)
        out.append((key, current))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_delays_and_hops_match_plain_python(spark, seed):
    rnd = random.Random(seed)
    rows = _random_captures(rnd)
    raw = spark.createDataFrame([tuple(r.get(f) for f in RAW_CAPTURE_FIELDS) for r in rows], RAW_CAPTURE_SCHEMA)
    raw = raw.repartition(rnd.randint(1, 9))
    captures = canonical_captures(raw)
    flows = spark.createDataFrame(FLOWS, "flow_id long, ip_src string, ip_dst string, src_mac string, dst_mac string")

    pk = _packets(rows)
    expected_hops = sorted(((k[0], k[1], k[2], k[3], c[0][0], len(c) // 2) for k, c in pk), key=repr)
    got_hops = sorted((tuple(r) for r in packets.probe_hop_count(captures).collect()), key=repr)
    assert got_hops == expected_hops

    ends = {(f[1], f[2]): (f[3].lower(), f[4].lower()) for f in FLOWS}
    expected_delays = []
    for (ip_src, ip_dst, ip_id, seq), caps in pk:
        if (ip_src, ip_dst) not in ends:
            continue
        src_mac, dst_mac = ends[(ip_src, ip_dst)]
        sent = [t for t, s, _ in caps if s == src_mac]
        received = [t for t, _, d in caps if d == dst_mac]
        if sent:
            r = max(received) if received else None
            expected_delays.append((ip_src, ip_dst, ip_id, seq, min(sent), r, None if r is None else r - min(sent)))
    got_delays = [tuple(r) for r in delay.probe_delays(captures, flows).collect()]
    assert sorted(got_delays, key=repr) == sorted(expected_delays, key=repr)


@pytest.mark.parametrize("seed", [4, 5])
def test_shifted_loss_equals_a_plain_range_count(spark, seed):
    from netgauge.operators.loss import shifted_loss

    rnd = random.Random(seed)
    w = 1_000_000_000
    base = 1_772_409_600 * w
    data = []
    for _ in range(600):
        flow = rnd.choice([("a", "b"), ("c", "d")])
        t = base + rnd.randint(-3 * w, 12 * w)
        sent, received = rnd.random() < 0.5, rnd.random() < 0.6
        data.append((*flow, t, sent, received))
    windows = {}
    for s_ip, d_ip, t, sent, _ in data:
        if sent:
            start = t - t % w
            windows[(s_ip, d_ip, start)] = windows.get((s_ip, d_ip, start), 0) + 1
    shifts = {k: rnd.choice([0, 1, w - 1, w, 2_500_000_000, -700_000_000, -3 * w]) for k in windows}
    data_df = spark.createDataFrame(data, "ip_src string, ip_dst string, ts_ns long, is_sent boolean, is_received boolean")
    win_df = spark.createDataFrame([(*k, n, shifts[k]) for k, n in windows.items()],
                                   "ip_src string, ip_dst string, start_ns long, sent long, shift_ns long")
    got = {(r["ip_src"], r["ip_dst"], r["start_ns"]): r["received"] for r in shifted_loss(data_df, win_df, w).collect()}
    for (s_ip, d_ip, start), n in windows.items():
        lo = start + shifts[(s_ip, d_ip, start)]
        expected = sum(1 for a, b, t, _, rec in data if rec and (a, b) == (s_ip, d_ip) and lo <= t < lo + w)
        assert got[(s_ip, d_ip, start)] == expected
    assert len(got) == len(windows)
