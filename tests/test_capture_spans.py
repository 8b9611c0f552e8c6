"""Time bounds on the stored captures keep other days' files unread; the keyed store counts replayed writes once."""

import os

from netgauge.plans.storing import ingest_captures, upsert_keyed_writes
from netgauge.sinks.snapshots import latest_snapshot
from netgauge.sinks.tables import Target
from netgauge.sources.captures import DAY_NS, read_captures
from tests.helpers import epoch_text, raw_frame


def test_time_bounds_read_only_their_days(spark, scratch):
    first = 19_700 * DAY_NS
    rows = [{"doc_id": f"d{h}", "time_epoch": epoch_text(first + h * DAY_NS // 4), "protocols": "eth", "eth_src": "a", "eth_dst": "b"} for h in range(12)]
    raw_frame(spark, rows).write.parquet(os.path.join(scratch, "raw"))
    stored = os.path.join(scratch, "captures")
    ingest_captures(spark, os.path.join(scratch, "raw"), Target(stored), Target(os.path.join(scratch, "quarantine")))
    assert read_captures(spark, stored).count() == 12
    assert read_captures(spark, os.path.join(scratch, "none"), 1, 2).count() == 0
    for day in os.listdir(stored):
        for name in os.listdir(os.path.join(stored, day)) if day.startswith("capture_date=") and day != "capture_date=2023-12-10" else ():
            with open(os.path.join(stored, day, name), "wb"):
                pass  # an empty file cannot be read as Parquet
    inside = read_captures(spark, stored, first + DAY_NS, first + 2 * DAY_NS - 1)
    assert sorted(r.doc_id for r in inside.collect()) == ["d5", "d6", "d7"]


def test_replayed_writes_count_once(spark, scratch):
    schema = "write_id long, batch_no long, name string, sex string, age int"
    batches = [[(1, 1, "a", "M", 1), (2, 1, "a", None, 2), (3, 1, "b", "F", 3)], [(4, 2, "a", "M", None), (5, 2, "c", "F", 5)]]
    for batch in (0, 1, 1, 0):
        upsert_keyed_writes(spark, spark.createDataFrame(batches[batch], schema), scratch)
    number, store = latest_snapshot(spark, scratch)
    assert number == 4
    assert sorted(map(tuple, store.collect())) == [("a", "M", None, 2, 4, 3), ("b", "F", 3, 1, 3, 1), ("c", "F", 5, 2, 5, 1)]
