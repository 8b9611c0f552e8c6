"""Hand-worked convergence impact and delay causes on made-up captures."""

from netgauge.operators.impact import MINUTE_NS, convergence_impact, sums_per_span
from netgauge.operators.packets import delay_causes, packet_stretches
from netgauge.schema import PROBE_STACK

EVENTS = "ip_src string, ip_dst string, at_ns long, sent long, received long, probes long, answers long, delay_ns long"
SECOND = 1_000_000_000


def test_overlapping_spans_of_any_length_each_count_every_event(spark):
    times = [0, 1, MINUTE_NS - 1, MINUTE_NS, 5 * MINUTE_NS + 7, 90 * MINUTE_NS, 90 * MINUTE_NS + 1]
    events = spark.createDataFrame([("a", "b", t, 1, 0, 0, 0, 0) for t in times], EVENTS)
    spans = [(0, 1), (1, MINUTE_NS), (0, 90 * MINUTE_NS), (MINUTE_NS - 1, 90 * MINUTE_NS + 1), (7, 7), (-MINUTE_NS, 2)]
    got = sums_per_span(events, spark.createDataFrame(spans, "from_ns long, to_ns long"))
    expected = {span: sum(span[0] <= t < span[1] for t in times) for span in spans if span[0] < span[1]}
    assert {(r.from_ns, r.to_ns): r.sent for r in got.collect()} == expected


def test_impact_compares_an_episode_with_the_time_before(spark):
    start, end = 3600 * SECOND, 3700 * SECOND
    data = [(start - 1, 1, 1), (start - 600 * SECOND, 1, 0), (start - 601 * SECOND, 1, 0), (start, 1, 0), (end, 1, 1), (end + 1, 1, 1)]
    rows = [("a", "b", t, s, r, 0, 0, 0) for t, s, r in data]
    rows += [("a", "b", start - 5, 0, 0, 1, 1, 10), ("a", "b", start + 5, 0, 0, 1, 1, 30), ("a", "b", start + 6, 0, 0, 1, 1, 50)]
    # One flow has only an unanswered probe during the episode, another only traffic before it.
    rows += [("a", "c", start + 1, 0, 0, 1, 0, 0), ("a", "d", start - 1, 1, 1, 0, 0, 0)]
    episodes = spark.createDataFrame([(start, end)], "first_ns long, last_ns long")
    got = sorted(tuple(r) for r in convergence_impact(episodes, spark.createDataFrame(rows, EVENTS)).collect())
    assert got == [(start, end, "a", "b", 2, 2, 0.5, 0.5, 10.0, 40.0), (start, end, "a", "c", 0, 0, None, None, None, None)]


def test_cause_is_the_stretch_far_above_its_shortest_time(spark):
    # Links s>r and r>d; each packet is captured at both ends of both, the last one only once.
    ways = {1: (0, 1, 3, 4), 2: (0, 2, 23, 24), 3: (0, 31, 33, 34)}
    captures = [
        ("1", "2", PROBE_STACK, "0x1", packet, packet * 10 * SECOND + t, *link)
        for packet, times in ways.items() for t, link in zip(times, (("s", "r"), ("s", "r"), ("r", "d"), ("r", "d")))
    ] + [("1", "2", PROBE_STACK, "0x1", 4, 40 * SECOND, "s", "r")]
    schema = "ip_src string, ip_dst string, protocols string, ip_id string, tcp_seq long, ts_ns long, eth_src string, eth_dst string"
    packets = [("1", "2", "0x1", n, n * 10 * SECOND, 24) for n in (2, 3, 4)]
    outliers = spark.createDataFrame(packets, "ip_src string, ip_dst string, ip_id string, tcp_seq long, sent_ns long, delay_ns long")
    spans = outliers.withColumn("first_ns", outliers.sent_ns)
    got = {r.tcp_seq: tuple(r)[6:] for r in delay_causes(outliers, spans, packet_stretches(spark.createDataFrame(captures, schema))).collect()}
    assert got == {2: ("s>r", "r>d", 19), 3: ("s>r", "s>r", 30), 4: (None, None, None)}
