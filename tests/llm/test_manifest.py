"""The corpus manifest against trees built in plain Python, over made-up documents."""

import os
from hashlib import sha256

import pytest

from netgauge.llm.manifest import check_documents, height, log_position, read_proof, write_manifest

SCHEMA = "doc_id long, text string, lang string, tree string, digest string, place int, n int"
COLUMNS = ["doc_id", "lang", "text"]


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[2], row[1])))


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([h("".join(out[-1][i : i + 8])) for i in range(0, len(out[-1]), 8)])
    return out


def siblings(tree: list[list[str]], i: int) -> list[str]:
    out = []
    for nodes in tree[:-1]:
        left = i - i % 8
        out += nodes[left:i] + nodes[i + 1 : left + 8]
        i //= 8
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: one language spans two rounds of builders, others have one row, nine rows or no name."""
    rows = [(i, f"Text {i}", "en", "t", "d", 1, 2) for i in range(4200)]
    rows += [(i, None if i % 2 else "", "é", "t", "d", 1, 2) for i in range(9)] + [(7, "only", "de", "t", "d", 1, 2)]
    return rows + [(5, "a", None, "t", "d", 1, 2), (5, "b", None, "t", "d", 1, 2), (None, "c", None, "t", "d", 1, 2), (6, "d", None, "t", "d", 1, 2), (6, "d", None, "t", "d", 1, 2)]


@pytest.mark.parametrize("n", [1, 2, 8, 9, 64, 65, 513])
def test_log_positions_follow_the_order_of_completion(n):
    order, top = [], height(n)
    for i in range(n):
        order.append((0, i))
        for level in range(1, top + 1):
            if i + 1 == n or (i + 1) % 8**level == 0:
                order.append((level, i // 8**level))
    assert [log_position(level, place, n) for level, place in order] == list(range(len(order)))


def test_manifest_proves_documents_and_finds_altered_ones(spark, rows, scratch):
    docs, path = spark.createDataFrame(rows, SCHEMA).repartition(5), os.path.join(scratch, "log")
    write_manifest(docs, path, COLUMNS)
    altered = {(17, "en"), (4199, "en"), (7, "de")}
    now = [(*r[:1], r[1] + "!" if (r[0], r[2]) in altered else r[1], *r[2:]) for r in rows if (r[0], r[2]) != (18, "en")]
    got = check_documents(spark, path, spark.createDataFrame([*now, (99_999, "new", "en", "", "", 0, 0)], SCHEMA), COLUMNS).collect()

    groups = {}
    for r in rows:
        groups.setdefault(r[2], []).append(r)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for g in names:
        groups[g].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
    trees = {g: levels([leaf(r) for r in groups[g]]) for g in names}
    corpus = levels([trees[g][-1][0] for g in names])
    expected = []
    for k, g in enumerate(names):
        for i, r in enumerate(groups[g]):
            proof = h("".join(siblings(trees[g], i) + siblings(corpus, k)))
            expected.append((r[0], leaf(r), trees[g][-1][0], corpus[-1][0], proof, (r[0], g) not in altered | {(18, "en")}))
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got), key=repr) == sorted(expected, key=repr)
    assert [r.folded_root for r in got if r.doc_id == 18 and r.leaf == leaf(rows[18])] == [None]
    assert read_proof(spark, path, "en", 4100) == siblings(trees["en"], 4100)
    with pytest.raises(KeyError):
        read_proof(spark, path, "fr", 1)


def test_empty_manifest(spark, scratch):
    nothing = spark.createDataFrame([], SCHEMA)
    write_manifest(nothing, os.path.join(scratch, "log"), COLUMNS)
    assert check_documents(spark, os.path.join(scratch, "log"), nothing, COLUMNS).count() == 0
