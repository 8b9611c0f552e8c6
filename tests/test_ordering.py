"""The bucketed ordering operators against plain Python over the same rows."""

import random
from fractions import Fraction
from math import ceil

from pyspark.sql import functions as F

from netgauge.functions.timebins import floor_div
from netgauge.operators.ordering import gap_sessions, running_number
from netgauge.operators.quantiles import nearest_rank_percentiles

GAP = 1_000


def _sessions_brute(rows):
    out = {}
    by_key = {}
    for k, t in rows:
        by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        ts.sort()
        start = prev = None
        for t in ts:
            if prev is None or t - prev > GAP:
                start = t
            out.setdefault((k, t), set()).add(start)
            prev = t
    return out


def test_gap_sessions_match_a_sequential_scan(spark):
    rnd = random.Random(7)
    rows = []
    for key in ["a", "b", None]:
        t = 10_000
        for _ in range(300):
            t += rnd.choice([0, 1, 999, 1000, 1001, 1500, 5000, 250])
            rows.append((key, t))
    # one key whose run crosses many buckets without a break
    rows += [("hot", 50_000 + 900 * i) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, t long")
    got = gap_sessions(df, ["k"], "t", GAP).collect()
    expected = _sessions_brute(rows)
    assert len(got) == len(rows)
    for r in got:
        assert r["session_start_ns"] in expected[(r["k"], r["t"])]
    hot = {r["session_start_ns"] for r in got if r["k"] == "hot"}
    assert hot == {50_000}


def test_gap_sessions_without_keys(spark):
    rows = [(t,) for t in [0, 500, 1500, 2600, 2700, 10_000]]
    got = gap_sessions(spark.createDataFrame(rows, "t long"), [], "t", GAP).orderBy("t").collect()
    assert [r["session_start_ns"] for r in got] == [0, 0, 0, 2600, 2600, 10_000]


def test_running_number_equals_row_number_and_lag(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["x", "y"]), i, rnd.randint(-50, 50)) for i in range(500)]
    df = spark.createDataFrame(rows, "p string, o long, v long")
    got = running_number(df, ["p"], ["o"], floor_div("o", 37), ["v"]).collect()
    for p in ["x", "y"]:
        mine = sorted((r["o"], r["seq"], r["prev_v"]) for r in got if r["p"] == p)
        ordered = sorted((o, v) for q, o, v in rows if q == p)
        expected = [(o, i + 1, ordered[i - 1][1] if i else None) for i, (o, _) in enumerate(ordered)]
        assert mine == expected


def test_nearest_rank_percentiles_match_sorting(spark):
    rnd = random.Random(11)
    rows = [("f1", rnd.randint(-10**12, 10**12)) for _ in range(997)]
    rows += [("f2", v) for v in [5, 5, 5, 7]] + [("f3", -3)] + [("f4", None)]
    rows += [("f5", rnd.choice([3_000_000, 3_000_001, 2_999_999])) for _ in range(300)]
    df = spark.createDataFrame(rows, "g string, v long")
    probs = {"p50": "0.5", "p90": "0.9", "p99": "0.99"}
    got = {r["g"]: r for r in nearest_rank_percentiles(df, ["g"], "v", probs).collect()}
    assert set(got) == {"f1", "f2", "f3", "f5"}
    for g in got:
        vals = sorted(v for k, v in rows if k == g and v is not None)
        assert got[g]["n"] == len(vals)
        for name, p in probs.items():
            rank = max(1, ceil(Fraction(p) * len(vals)))
            assert got[g][name] == vals[rank - 1], (g, name)
