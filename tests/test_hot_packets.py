"""A packet captured very often is paired slice by slice, with the same pairs."""

import pytest

from netgauge.operators import delay
from netgauge.operators.ingest import canonical_captures
from netgauge.schema import PROBE_STACK
from tests.helpers import BASE_SECOND, epoch_text, raw_frame


@pytest.mark.parametrize("slice_captures", [1, 7, 1000])
def test_slices_keep_every_pair(spark, monkeypatch, slice_captures):
    monkeypatch.setattr(delay, "SLICE_CAPTURES", slice_captures)
    flows = spark.createDataFrame([(1, "1", "2", "s", "d")], "flow_id long, ip_src string, ip_dst string, src_mac string, dst_mac string")
    ends = [("a", "s", "m", 5), ("a", "m", "d", 40), ("b", "s", "m", 3), ("c", "m", "d", 2), ("e", "s", "d", 2)]
    rows, expected = [], []
    for packet, src, dst, times in ends:
        for i in range(times):
            rows.append(dict(doc_id=f"{packet}{src}{dst}{i}", time_epoch=epoch_text(BASE_SECOND * 10**9 + i), protocols=PROBE_STACK,
                             ip_src="1", ip_dst="2", ip_id=packet, tcp_seq="1", eth_src=src, eth_dst=dst, length="60"))
    for sent in (r for r in rows if r["eth_src"] == "s"):
        met = [r["doc_id"] for r in rows if r["ip_id"] == sent["ip_id"] and r["eth_dst"] == "d"]
        expected += [(sent["doc_id"], m) for m in met or [None]]
    pairs = delay.send_receive_pairs(canonical_captures(raw_frame(spark, rows)), flows)
    assert sorted(map(tuple, pairs.select("sent_doc_id", "received_doc_id").collect()), key=repr) == sorted(expected, key=repr)
