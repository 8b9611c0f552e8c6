"""SpotSigs fingerprints: chains of content words that follow common words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netgauge.llm.set_pairs import length_class, pairs_across, rare_elements
from netgauge.llm.tables import ship_package, stored
from netgauge.llm.words import mixed, text_groups, word_hashes
from netgauge.operators.components import connected_components

# Common words of English, German, French and Spanish prose. They anchor signatures and never belong to a chain.
ANCHORS = (
    "the of and to in is that it for was on are as with be by at from this an or "
    "der die das und ist in den von zu mit sich des auf ein eine dem im nicht "
    "le la les de des et un une du en est que qui dans pour au par sur "
    "el los las del y una es se por con para su al lo como"
).split()
_ANCHOR_HASHES = np.unique(word_hashes(ANCHORS)[0])
_CHAIN, _DISTANCE = 2, 2


def signature_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The distinct signatures of each text as sorted unsigned 32-bit integers.

    After each anchor, a signature joins the next content words, taking every
    second one, two in all; near a text's end it is shorter. The start of a text
    is an anchor as well, so any text with a content word has a signature. A text
    of common words alone has one that stands for all its words in order, and
    one without words has none.
    """
    hashes, counts = word_hashes(texts)
    common = np.isin(hashes, _ANCHOR_HASHES)
    owner = np.repeat(np.arange(len(texts)), counts)
    first = np.zeros(len(hashes), bool)
    begins = np.cumsum(counts) - counts
    first[begins[counts > 0]] = True
    content = np.flatnonzero(~common)
    # Each anchor's chain starts at the first content word behind it; a first content word starts one itself.
    anchors = np.flatnonzero(common | first)
    start = np.searchsorted(content, anchors)
    known = start < len(content)
    start, of = start[known], owner[anchors[known]]
    inside = owner[content[start]] == of
    start, of = start[inside], of[inside]
    key = np.zeros(len(start), np.uint64)
    for j in range(_CHAIN):
        at = np.minimum(start + j * _DISTANCE, len(content) - 1)
        there = (start + j * _DISTANCE < len(content)) & (owner[content[at]] == of)
        key = np.where(there, mixed(key * np.uint64(3) + hashes[content[at]]), key)
    bare = np.setdiff1d(np.flatnonzero(counts), of)
    for i in bare.tolist():
        whole = np.uint64(0)
        for part in hashes[begins[i] : begins[i] + counts[i]]:
            whole = mixed(np.array([whole]) * np.uint64(3) + part)[0]
        of, key = np.r_[of, i], np.r_[key, whole]
    packed = np.unique((of.astype(np.uint64) << np.uint64(32)) | (key >> np.uint64(32)))
    ends = np.searchsorted(packed, np.arange(len(texts) + 1).astype(np.uint64) << np.uint64(32))
    return [packed[a:b].astype("<u4") for a, b in zip(ends, ends[1:])]


def length_partition(size: int, similarity: float = 0.5) -> int:
    """The partition of a set length: sets two partitions apart cannot reach ``similarity``."""
    return int(np.log(size) / -np.log(similarity)) if size else -1


def likeness(x: np.ndarray, y: np.ndarray, at_least: float = 0.0) -> float:
    """Jaccard similarity of two signature sets, 0 when it cannot reach ``at_least``; two empty sets are equal.

    Lengths alone bound the similarity, so sets from distant length partitions
    are told apart without being compared.
    """
    small, large = sorted((x, y), key=len)
    if not len(large):
        return 1.0
    if not len(small) or len(small) < at_least * len(large):
        return 0.0
    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
    shared = int((large[at] == small).sum())
    found = shared / (len(small) + len(large) - shared)
    return found if found >= at_least else 0.0


def compare_versions(docs: DataFrame, text: str, others: list[str]) -> DataFrame:
    """``docs`` with fingerprints of its texts and how like ``text`` each of the ``others`` is.

    Adds ``<column>_fingerprint`` for every text column (its length partition,
    then its signatures in hexadecimal) and ``<column>_likeness`` for the others:
    the Jaccard similarity of the signature sets, 0 to 1. Equal texts have equal
    fingerprints. The text columns are dropped, columns that already have an
    added name are replaced, and all others are kept. Null counts as empty.
    """
    ship_package(docs.sparkSession)
    columns = [text, *others]
    added = [f"{c}_fingerprint" for c in columns] + [f"{c}_likeness" for c in others]
    docs = docs.drop(*added)
    kept = [c for c in docs.columns if c not in columns]
    schema = docs.select(*kept).schema
    for name in added:
        schema = schema.add(name, "double" if name.endswith("_likeness") else "string")

    def fingerprint(signatures: np.ndarray) -> str:
        return f"{length_partition(len(signatures))}:{signatures.astype('>u4').tobytes().hex()}"

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, own in text_groups(batch, text):
                sets = {text: signature_sets(own)} | {c: signature_sets(rows[c].to_pylist()) for c in others}
                values = [[fingerprint(s) for s in sets[c]] for c in columns]
                values += [[likeness(x, y) for x, y in zip(sets[text], sets[c])] for c in others]
                types = [pa.string()] * len(columns) + [pa.float64()] * len(others)
                yield pa.RecordBatch.from_arrays(
                    [*rows.select(kept).columns, *map(pa.array, values, types)], [*kept, *added]
                )

    return docs.mapInArrow(compared, schema)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in text_groups(batch, "text"):
            sets = pa.array([s.tobytes() for s in signature_sets(texts)], pa.binary())
            yield pa.RecordBatch.from_arrays([rows["doc_id"], sets], ["doc_id", "shingles"])


def _alike(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sides = zip(batch["a_set"].to_pylist(), batch["b_set"].to_pylist())
        alike = [likeness(np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4"), similarity) > 0 for x, y in sides]
        yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))


def similar_documents(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row per document with the group of documents whose fingerprints are ``similarity`` alike, also through others.

    Equal fingerprints count as one. Fingerprints meet on their rarest signatures
    within neighbouring length partitions: first with one fingerprint of each
    signature and partition, which settles large groups of copies without
    pairing their members, then with all that can still join another group.

    ``docs`` has doc_id and text; other columns are ignored. Returns doc_id,
    group_id, the smallest doc_id of the group, and group_size. Texts without
    words, null ones among them, have equal fingerprints. Repeated rows each count.
    """
    ship_package(docs.sparkSession)
    signed = stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .mapInArrow(_signed, "doc_id long, shingles binary")
        .select("*", F.monotonically_increasing_id().alias("number"), F.sha2("shingles", 256).alias("content")),
        "spot-signatures",
    )
    distinct = stored(
        signed.groupBy("content").agg(F.min("number").alias("row"), F.min("shingles").alias("shingles")), "distinct-signatures"
    )
    sets = [distinct.select(F.col("row").alias(s), F.col("shingles").alias(f"{s}_set")) for s in "ab"]

    def linked(pairs: DataFrame) -> DataFrame:
        both = pairs.join(sets[0], "a").join(sets[1], "b")
        return stored(both.mapInArrow(lambda batches: _alike(batches, similarity), "a long, b long"), "alike")

    rare = rare_elements(
        distinct.select("row", F.col("row").alias("root"), "shingles", F.lit(None).cast("binary").alias("weights")), similarity
    )
    placed = rare.withColumn("class", length_class(F.col("total"), similarity))
    first = stored(placed.groupBy("shingle", "class").agg(F.min("row").alias("a")), "first-fingerprints")
    met = placed.join(first, ["shingle", "class"]).filter("a != row").select("a", F.col("row").alias("b")).distinct()
    links = linked(met)
    roots = stored(connected_components(links, "a", "b").toDF("row", "found"), "first-groups")
    rooted = rare.join(roots, "row", "left").withColumn("root", F.coalesce("found", "root")).drop("found")
    links = links.unionByName(linked(pairs_across(rooted, similarity)))
    roots = stored(connected_components(links, "a", "b").toDF("row", "root"), "groups")

    classes = stored(
        distinct.join(roots, "row", "left").select("content", F.coalesce("root", "row").alias("class")), "fingerprint-classes"
    )
    members = stored(signed.join(classes, "content").select("doc_id", "class"), "grouped")
    groups = stored(members.groupBy("class").agg(F.min("doc_id").alias("group_id"), F.count("*").alias("group_size")), "group-sizes")
    return members.join(groups, "class").select("doc_id", "group_id", "group_size")
