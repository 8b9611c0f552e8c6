"""Groups of similar fingerprints against a comparison of all pairs, and numbering of pieces across ranges."""

import random

import pytest

from netgauge.llm import packing
from netgauge.llm.spot_signatures import likeness, signature_sets, similar_documents
from netgauge.llm.tokens import tokenizer_json

WORDS = "harbor lantern copper garden river winter stone silver cloud marble forest thunder night amber field".split()


def edited(words, times):
    words = list(words)
    for _ in range(times):
        words[random.randrange(len(words))] = random.choice(WORDS) + str(random.randrange(50))
    return words


def brute_force_groups(texts, similarity):
    sets, root = signature_sets(texts), list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if likeness(sets[i], sets[j]) >= similarity and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


@pytest.mark.parametrize("similarity", [0.5, 0.8])
def test_groups_match_a_comparison_of_all_pairs(spark, similarity):
    """Made-up texts: chains of edits, a large group of near copies, short texts of frequent words, copies, nulls."""
    random.seed(3)
    texts = [None, "", "the of and", "the harbor", "the harbor"]
    for length in (8, 30, 60, 200):
        for _ in range(6):
            words = [w for _ in range(length) for w in ("the", random.choice(WORDS) + str(random.randrange(50)))]
            for _ in range(6):
                texts.append(" ".join(words))
                words = edited(words, max(1, length // 20))
    base = [w for _ in range(80) for w in ("of", random.choice(WORDS) + str(random.randrange(50)))]
    texts += [" ".join(edited(base, random.randrange(12))) for _ in range(60)] + ["the " + random.choice(WORDS) for _ in range(40)]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, root string").repartition(5)
    expected = brute_force_groups(texts, similarity)
    got = {r.doc_id: (r.group_id, r.group_size) for r in similar_documents(frame, similarity).collect()}
    assert got == {i: (r, expected.count(r)) for i, r in enumerate(expected)}
    assert 10 < len(set(expected)) < len(texts) - 40


def test_similar_documents_of_an_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sequences_are_numbered_across_ranges_of_partitions(spark, monkeypatch):
    monkeypatch.setattr(packing, "_RANGE", 2)
    docs = spark.createDataFrame([(i, "word " * (i % 23)) for i in range(300)], "doc_id long, text string").repartition(7)
    packed = packing.pack_documents(docs, tokenizer_json(), longest=16).toPandas().sort_values("sequence_id")
    assert packed["sequence_id"].tolist() == list(range(len(packed)))
    assert packed["length"].is_monotonic_decreasing
