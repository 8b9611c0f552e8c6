"""Periodic runs against a search over every period, on made-up texts."""

import random

import numpy as np
import pytest

from netgauge.llm.repeated_runs import LONGEST_BLOCK, PRIME, find_runs, inverse, runs_of_texts, transform


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    out = []
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            run = words[i : j + q]
            if j > i and len(run) >= max(24, 3 * q) and not any(run[r:] == run[:-r] for r in range(1, q)):
                out.append((i, len(run), q))
            i = j + 1
    return sorted(out, key=lambda run: (run[0], run[2]))


def found(result) -> list[tuple[int, int, int]]:
    return [(r["start"], r["length"], r["period"]) for r in result[0]]


def repetitive(rng: random.Random) -> list[str]:
    names, words = rng.choice([1, 2, 3, 5, 1000]), []
    for _ in range(rng.randint(0, 8)):
        part = [str(rng.randrange(names)) for _ in range(rng.randint(1, 50))]
        words += (part * 7)[: int(len(part) * rng.uniform(1, 6))]
    return words


def test_runs_equal_those_of_every_period():
    rng = random.Random(3)
    texts = [repetitive(rng) for _ in range(250)]
    got = runs_of_texts([" ".join(t) for t in texts])
    assert [found(g) for g in got] == [all_runs(t) for t in texts]
    assert sum(map(len, (g[0] for g in got))) > 100


@pytest.mark.parametrize("size", [16, 128, 256, 4096, 1 << 16])
def test_transform_multiplies_convolutions_exactly(size):
    rng = np.random.default_rng(size)
    a, b = rng.integers(-PRIME // 2, PRIME // 2, (2, size))
    b[8:] = 0
    expected = sum(int(b[k]) * np.roll(a, k) for k in range(8)) % PRIME
    product = transform(a[None].astype(float)) * transform(b[None].astype(float))
    got = inverse(np.remainder(product, PRIME)) * pow(size, -1, PRIME)
    assert (np.remainder(got[0], PRIME).astype(int) == expected).all()


def test_period_beyond_the_longest_block():
    words = [str(i * 7919 % 100_003) for i in range(2 * LONGEST_BLOCK + 5_000)]
    assert found(runs_of_texts([" ".join(words * 3)])[0]) == [(0, 3 * len(words), len(words))]


def test_documents_with_odd_rows(spark):
    # Made-up texts; the no-break space belongs to a word.
    rows = [(1, None), (2, ""), (3, " \n"), (None, "a b " * 12), (4, "x " + "a b\tc\n" * 12 + "y"), (4, "a " * 23), (4, "a " * 23)]
    docs = spark.createDataFrame([(*r, 0, "z") for r in rows], "doc_id long, text string, runs int, collapsed string")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in find_runs(docs).collect()]
    once = (4, [], " ".join("a" * 23))
    expected = [(1, [], ""), (2, [], ""), (3, [], ""), (None, [(0, 24, 2)], "a b"), (4, [(1, 24, 2)], "x a b c y"), once, once]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert find_runs(docs.limit(0)).count() == 0
