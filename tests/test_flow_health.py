"""The health stream equals the batch summary after every trigger, whatever arrives late and however often it restarts."""

import os

import pyarrow.parquet as pq
import pytest

from netgauge.operators import delay, jitter, loss, reports
from netgauge.operators.ingest import canonical_captures
from netgauge.schema import DATA_STACK, PROBE_STACK
from netgauge.sources.captures import read_raw_captures
from netgauge.streaming import jobs
from netgauge.streaming.health import health_writer, read_flow_health
from tests.helpers import BASE_SECOND, epoch_text, raw_frame


def lines(df) -> list[tuple]:
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


def summary(raw, flows):
    captures = canonical_captures(raw)
    delays = delay.probe_delays(captures, flows)
    return reports.flow_health_summary(flows, delays, jitter.jitter_adjacent(delays), loss.flow_data_captures(captures, flows), captures)


def test_every_trigger_equals_the_batch_summary(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    flows = spark.read.parquet(os.path.join(folder, "flow_catalog.parquet"))
    table, source, health = pq.read_table(os.path.join(folder, "capture_log.parquet")), os.path.join(scratch, "in"), os.path.join(scratch, "health")
    os.makedirs(source)
    # The latest captures come first and the oldest last, so that every trigger revises earlier hours.
    cuts = [0, table.num_rows // 3, 2 * table.num_rows // 3, table.num_rows]
    for i in (2, 0, 1):
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), os.path.join(source, f"{i}.parquet"))
        jobs.start_flow_health(spark, source, flows, health, os.path.join(scratch, "ck"), {"availableNow": True}).awaitTermination()
        assert lines(read_flow_health(spark, health)) == lines(summary(read_raw_captures(spark, source), flows))


@pytest.fixture()
def flows(spark):
    rows = [(1, "10.0.0.1", "10.0.0.2", "AA:00", "bb:00"), (2, "10.0.0.1", "10.0.0.9", "aa:00", "cc:00")]
    return spark.createDataFrame(rows, "flow_id long, ip_src string, ip_dst string, src_mac string, dst_mac string")


def capture(n: int, ms: int, src: str, dst: str, packet: int = 1, protocols: str = PROBE_STACK) -> dict:
    """A made-up capture ``ms`` after the last millisecond of an hour."""
    hour_end = (BASE_SECOND // 3600 + 1) * 3600 * 1_000
    return {"doc_id": f"d{n}", "time_epoch": epoch_text((hour_end + ms) * 1_000_000), "protocols": protocols, "eth_src": src, "eth_dst": dst,
            "ip_src": "10.0.0.1", "ip_dst": "10.0.0.2", "ip_id": f"0x{packet:08x}", "tcp_seq": "7", "length": "100"}


def test_late_captures_join_packets_across_hours(spark, flows, scratch):
    ends = ("aa:00", "r:00"), ("r:00", "bb:00")
    batches = [
        [capture(1, -1500, *ends[0]), capture(2, 500, *ends[1]), capture(3, 900, *ends[0], 2), capture(4, 950, *ends[1], 2)],
        [capture(1, -1500, *ends[0]), capture(5, -3_600_000, *ends[0], 3), capture(6, -3_599_990, *ends[1], 3)],
        # This one closes the gap between the two captures of packet 1, in the hour before.
        [capture(7, -500, "r:00", "s:00"), capture(8, 10, *ends[0], 4, DATA_STACK)],
        [],
        [capture(9, 7_200_000, "x:00", "y:00", 5)],
    ]
    write, seen = health_writer(flows, scratch), []
    for number, batch in enumerate(batches):
        seen += batch
        for _ in range(2 if number == 2 else 1):  # a trigger that is replayed changes nothing
            write(raw_frame(spark, batch), number)
        assert lines(read_flow_health(spark, scratch)) == lines(summary(raw_frame(spark, seen), flows))


def test_a_trigger_reads_only_the_hours_it_revises(spark, flows, scratch):
    write = health_writer(flows, scratch)
    day = 24 * 3_600_000
    for number in range(3):
        write(raw_frame(spark, [capture(number, number * day, "aa:00", "bb:00", number)]), number)
    # Without their captures and packets the first days can only be used through their hourly figures.
    for folder in ("captures", "packets"):
        for path, _, files in os.walk(os.path.join(scratch, folder)):
            for name in files:
                if f"hour_ns={(BASE_SECOND // 3600 + 1) * 3600 * 10**9 + 2 * day * 10**6}" not in path and name.endswith(".parquet"):
                    with open(os.path.join(path, name), "wb"):
                        pass
    write(raw_frame(spark, [capture(9, 2 * day + 5_000, "aa:00", "bb:00", 9)]), 3)
    assert lines(read_flow_health(spark, scratch))[0][2:4] == (4, 4)
