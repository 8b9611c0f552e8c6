"""Stored windows follow late captures: only what they change is rewritten, and a second run finds nothing."""

import datetime as dt
import os

import pytest

from netgauge.operators.ingest import canonical_captures
from netgauge.plans.backfill import HOUR_NS, KEYS, SCHEMAS, backfill_windows, store_windows
from netgauge.plans.storing import ingest_captures
from netgauge.schema import DATA_STACK, PROBE_STACK
from netgauge.sinks.hourly import HourlyTables
from netgauge.sinks.tables import Target
from tests.helpers import epoch_text, raw_frame

START = 1_700_002_800  # a full hour
CUTOFF = dt.datetime.fromtimestamp(START + 7200, dt.timezone.utc)


def capture(ms: int, src: str, dst: str, packet: int, stack: str, late: bool = False) -> dict:
    """A made-up capture ``ms`` after the first hour's start, ingested before or after the cut-off."""
    ingest = CUTOFF + dt.timedelta(seconds=60 if late else -60)
    return {"doc_id": f"{ms}-{src}-{packet}", "time_epoch": epoch_text(START * 10**9 + ms * 10**6), "protocols": stack, "eth_src": src, "eth_dst": dst,
            "ip_src": "10.0.0.1", "ip_dst": "10.0.0.2", "ip_id": f"0x{packet:08x}", "tcp_seq": "7", "length": "100",
            "ingest_time": ingest.strftime("%Y-%m-%dT%H:%M:%S.000Z")}


@pytest.fixture()
def backfilled(spark, scratch):
    """Two hours of captures, of which some of the second hour's arrive late."""
    flows = spark.createDataFrame([(1, "10.0.0.1", "10.0.0.2", "aa", "bb")], "flow_id long, ip_src string, ip_dst string, src_mac string, dst_mac string")
    second = 3_600_000
    rows = [capture(100, "aa", "r", 1, PROBE_STACK), capture(110, "r", "bb", 1, PROBE_STACK), capture(200, "aa", "r", 2, DATA_STACK)]
    rows += [capture(second + 100, "aa", "r", 3, PROBE_STACK), capture(second + 200, "aa", "r", 4, DATA_STACK), capture(second + 950, "r", "bb", 4, DATA_STACK)]
    # The late answer to the probe moves the receive window by 800 ms, so that it now also holds late data.
    rows += [capture(second + 900, "r", "bb", 3, PROBE_STACK, True), capture(second + 1_700, "r", "bb", 5, DATA_STACK, True)]
    rows += [capture(2 * second + 5, "aa", "r", 6, DATA_STACK, True)]
    raw, canonical = raw_frame(spark, rows), os.path.join(scratch, "captures")
    raw.write.parquet(os.path.join(scratch, "raw"))
    ingest_captures(spark, os.path.join(scratch, "raw"), Target(canonical), Target(os.path.join(scratch, "quarantine")))
    tables = HourlyTables(spark, os.path.join(scratch, "windows"))
    store_windows(canonical_captures(raw).where("ingest_ts <= timestamp_seconds(%d)" % (START + 7200)), flows, tables)

    def run(number: int) -> list[tuple]:
        found = backfill_windows(spark, canonical, flows, tables, number, CUTOFF, (START + 7200) * 10**9)
        return sorted(((r.metric, r.eth_src, r.start_ns // 10**6 - START * 1000, r.old_value, r.new_value) for r in found.collect()), key=repr)

    return tables, run


def test_late_captures_change_only_what_rests_on_them(backfilled):
    tables, run = backfilled
    before, second = tables.record(0), 3_600_000
    expected = [(m, "r", second + ms, old, new) for m in ("link", "port") for ms, old, new in ((500, 200.0, 400.0), (1_500, None, 200.0))]
    assert run(1) == [*expected[:2], ("loss", None, second, 0.0, -1.0), *expected[2:]]
    after, first_hour, second_hour = tables.record(1), START * 10**9, START * 10**9 + HOUR_NS
    assert after[first_hour] == before[first_hour] and after[second_hour].name != before[second_hour].name
    loss = {r.start_ns: tuple(r) for r in tables.read("loss", SCHEMAS["loss"], after).collect()}
    assert loss[second_hour][4:8] == (800_000_000, 1, 2, -1.0)
    assert set(loss) == {first_hour, second_hour}


def test_second_run_and_replayed_run(backfilled):
    tables, run = backfilled
    first = run(1)
    assert run(1) == first and run(2) == []
    assert tables.record(2) == tables.record(1)
    assert all(tables.read(m, SCHEMAS[m], tables.record(2)).groupBy(*KEYS[m]).count().where("count > 1").isEmpty() for m in KEYS)
