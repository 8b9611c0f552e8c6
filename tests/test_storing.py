"""Storing jobs over a real data folder: a second run adds nothing, and the stored rows are the job's rows."""

import datetime as dt
import os

from netgauge.operators.ingest import storable_captures
from netgauge.sinks.tables import absent_rows
from tests.helpers import raw_frame
from netgauge.operators import delay, loss, packets, routing, throughput
from netgauge.operators.ingest import canonical_captures
from netgauge.plans import storing
from netgauge.sinks.tables import Target
from netgauge.sources.captures import read_raw_captures

CLOCK = dt.datetime(2026, 3, 2, 12, 0, 0)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_metric_stores_are_replay_safe(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    captures = canonical_captures(read_raw_captures(spark, os.path.join(folder, "capture_log.parquet"))).cache()
    flows = spark.read.parquet(os.path.join(folder, "flow_catalog.parquet"))
    t = {name: Target(os.path.join(scratch, name)) for name in ("delays", "first", "loss", "hops", "links", "conv")}
    for _ in range(2):
        storing.store_probe_delays(captures, flows, t["delays"])
        storing.store_first_probe_delay(captures, flows, t["first"])
        storing.store_packet_loss(captures, flows, t["loss"])
        storing.store_hop_counts(captures, t["hops"])
        storing.store_link_throughput(captures, t["links"], CLOCK)
    storing.store_route_convergence(captures, t["conv"], CLOCK)

    def stored(name, cols):
        return _rows(spark.read.parquet(t[name].path).select(*cols))

    delays = delay.probe_delays(captures, flows)
    assert stored("delays", delays.columns) == _rows(delays)
    first = delay.first_probe_delay(delays)
    assert stored("first", first.columns) == _rows(first)
    lost = loss.packet_loss_windows(captures, flows, delays)
    assert stored("loss", lost.columns) == _rows(lost)
    hops = packets.probe_hop_count(captures)
    assert stored("hops", hops.columns) == _rows(hops)
    links = spark.read.parquet(t["links"].path)
    assert links.count() == throughput.link_throughput_windows(captures).count()
    assert {r[0] for r in links.select("type").distinct().collect()} == {"link"}
    assert {r[0] for r in links.select("create_at").distinct().collect()} == {"2026-03-02 12:00:00"}
    conv = spark.read.parquet(t["conv"].path)
    assert _rows(conv.select("start_ns", "end_ns", "convergence_ns")) == _rows(routing.route_convergence(captures))


def test_captures_are_shuffled_before_they_are_sorted(spark):
    """Ingest sorts captures once, in the partitions they are stored from."""
    rows = [dict(doc_id=d, time_epoch=t) for d, t in (("a", "1772409600.5"), ("a", "1772409600.5"), ("b", "1772409601.5"), ("c", "x"))]
    once = absent_rows(storable_captures(raw_frame(spark, rows)), None, ["capture_date", "doc_id"])
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("Sort") < plan.index("Exchange")
    assert sorted(r.doc_id for r in once.collect()) == ["a", "b"]
