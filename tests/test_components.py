"""Connected components of chains, stars and separate pairs."""

from netgauge.operators.components import connected_components


def test_long_chain_with_its_smallest_node_at_the_far_end(spark):
    chain = [(i, i - 1) for i in range(1000, 1, -1)]
    other = [(5000, 5001), (5000, 5002), (7000, 7000), (None, 3)]
    found = connected_components(spark.createDataFrame(chain + other, "a long, b long"), "a", "b")
    roots = {r.node: r.root for r in found.collect()}
    assert roots == {i: 1 for i in range(1, 1001)} | {5000: 5000, 5001: 5000, 5002: 5000, 7000: 7000}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string"), "a", "b").count() == 0
