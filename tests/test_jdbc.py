"""Insert-if-absent through Spark's JDBC source, on an embedded in-memory Derby database."""

import pytest

from netgauge.sinks.tables import Target, insert_if_absent, read_target

DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


@pytest.fixture()
def target():
    return Target(
        fmt="jdbc",
        options={
            "url": "jdbc:derby:memory:netgauge_sink_test;create=true",
            "dbtable": "PORT_THROUGHPUT",
            "driver": DRIVER,
            "createTableColumnTypes": "eth_src VARCHAR(64)",
        },
    )


def test_jdbc_insert_if_absent_twice_adds_nothing(spark, target):
    rows = spark.createDataFrame(
        [("aa:00:00:00:00:01", 1772409600000000000, 120, 240.0), ("aa:00:00:00:00:02", 1772409600000000000, 60, 120.0)],
        "eth_src string, start_ns long, total_bytes long, bytes_per_s double",
    )
    assert read_target(spark, target) is None
    insert_if_absent(rows, target, ["eth_src", "start_ns"])
    insert_if_absent(rows, target, ["eth_src", "start_ns"])
    more = spark.createDataFrame([("aa:00:00:00:00:03", 1772409600500000000, 1, 2.0)], rows.schema)
    insert_if_absent(more.unionByName(rows), target, ["eth_src", "start_ns"])
    stored = sorted((r[0], r[1]) for r in read_target(spark, target).select("eth_src", "start_ns").collect())
    assert stored == [
        ("aa:00:00:00:00:01", 1772409600000000000),
        ("aa:00:00:00:00:02", 1772409600000000000),
        ("aa:00:00:00:00:03", 1772409600500000000),
    ]
