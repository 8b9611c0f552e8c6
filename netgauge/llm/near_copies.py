"""Groups of nearly equal texts: weighted MinHash signatures from hashed darts, banded and then compared exactly."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netgauge.llm.set_pairs import pairs_across, rare_elements
from netgauge.llm.tables import ship_package, stored, text_key
from netgauge.llm.words import mixed, text_groups, word_hashes
from netgauge.operators.components import connected_components
from netgauge.operators.joins import broadcast_if_small

# Buckets up to this many texts are compared pair by pair; larger ones against their most connected texts first.
_SMALL_BUCKET = 24
_CENTRES = 16


def weighted_shingles(texts: list[str | None], words: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and weight of every distinct shingle, by text.

    A shingle is ``words`` adjacent words; a shorter text is one shingle. One
    that occurs n times weighs 1 + ln(n).
    """
    hashes, counts = word_hashes(texts)
    pad = words - 1
    owner = np.repeat(np.arange(len(texts)), counts)
    spread = np.zeros(len(hashes) + pad, np.uint64)
    spread[: len(hashes)] = hashes
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
    left = np.repeat(counts, counts) - place
    shingle = np.zeros(len(hashes), np.uint64)
    for j in range(words):
        shingle = np.where(left > j, mixed(shingle * np.uint64(3) + spread[j : j + len(hashes)]), shingle)
    whole = (left >= words) | (place == 0)
    owner, shingle = owner[whole], shingle[whole]
    order = np.lexsort((shingle, owner))
    owner, shingle = owner[order], shingle[order]
    first = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (shingle[1:] != shingle[:-1])][: len(owner)])
    times = np.diff(np.r_[first, len(owner)])
    return owner[first], shingle[first], (1 + np.log(times)).astype(np.float64)


def dart_signatures(
    owner: np.ndarray, elements: np.ndarray, weights: np.ndarray, n: int, size: int, seed: int = 0
) -> np.ndarray:
    """Signatures of ``n`` weighted sets, (n, size): two agree at a place with their weighted Jaccard similarity.

    Hashed darts fall on each element's region, weight by rank, at a density of
    one per unit of area and at the same spots in every set. A dart below the
    element's weight counts for one of the ``size`` places, and the earliest
    rank stays. Ranks are searched up to a bound at which nearly all places are
    hit; sets with a place left empty are searched again to a higher bound. An
    empty set's signature is all ones (the largest rank).
    """
    out = np.full((n, size), np.inf)
    total = np.bincount(owner, weights, n)
    poisson = np.cumsum([np.exp(-1.0) / f for f in np.cumprod([1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11])])
    darts = size * (np.log(size) + 2)
    pending = total > 0
    while pending.any():
        bound = np.where(pending, darts / np.maximum(total, 1e-9), 0)
        live = pending[owner]
        o, e, w = owner[live], elements[live], weights[live]
        level = 0
        while len(o):
            low, width = 2.0**level - 1, 2.0**level
            # Cells of area 1: ``width`` of weight by ``1 / width`` of rank.
            cells = np.ceil(bound[o] * width).astype(np.int64)
            which = np.repeat(np.arange(len(o)), cells)
            cell = np.arange(len(which)) - np.repeat(np.cumsum(cells) - cells, cells)
            key = mixed(e[which] + mixed(cell.astype(np.uint64) * np.uint64(64) + np.uint64(level + 1 + 4096 * seed)))
            thrown = np.searchsorted(poisson, (key >> np.uint64(11)) / 2.0**53)
            dart = np.repeat(np.arange(len(which)), thrown)
            number = np.arange(len(dart)) - np.repeat(np.cumsum(thrown) - thrown, thrown)
            spot = mixed(key[dart] + (number.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
            height = low + width * ((mixed(spot) >> np.uint64(11)) / 2.0**53)
            rank = (cell[dart] + (spot >> np.uint64(11)) / 2.0**53) / width
            source = which[dart]
            hit = (height < w[source]) & (rank < bound[o[source]])
            place = (mixed(spot ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(size)).astype(np.int64)
            np.minimum.at(out.reshape(-1), o[source[hit]] * size + place[hit], rank[hit])
            level += 1
            taller = w > 2.0**level - 1
            o, e, w = o[taller], e[taller], w[taller]
        pending &= np.isinf(out).any(axis=1)
        darts *= 2
    return out


def _signed(batches: Iterator[pa.RecordBatch], bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    """Per text: its row key, a hash of its shingles and their weights, and one key per band."""
    for batch in batches:
        for part, texts in text_groups(batch, "text"):
            n = len(texts)
            owner, shingle, weight = weighted_shingles(texts)
            signature = dart_signatures(owner, shingle, weight, n, bands * rows).view(np.uint64)
            band_keys = np.zeros((n, bands), np.uint64)
            for j in range(rows):
                band_keys = mixed(band_keys * np.uint64(3) + signature[:, j * bands : (j + 1) * bands])
            band_keys = mixed(band_keys + np.arange(bands, dtype=np.uint64))
            content = np.zeros(n, np.uint64)
            np.add.at(content, owner, mixed(shingle + mixed(weight.view(np.uint64))))
            keys = pa.ListArray.from_arrays(
                pa.array(np.arange(0, (n + 1) * bands, bands, dtype=np.int32)), pa.array(band_keys.view(np.int64).ravel())
            )
            yield pa.RecordBatch.from_arrays(
                [*part.select(["row", "doc_id"]).columns, pa.array(content.view(np.int64)), keys],
                ["row", "doc_id", "content", "bands"],
            )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: its shingles (top 32 bits of their hashes, sorted) and their weights."""
    for batch in batches:
        for part, texts in text_groups(batch, "text"):
            owner, shingle, weight = weighted_shingles(texts)
            ends = np.searchsorted(owner, np.arange(len(texts) + 1))
            top = (shingle >> np.uint64(32)).astype("<u4")
            single = [bool((weight[x:y] == 1).all()) for x, y in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    part["row"],
                    pa.array([top[x:y].tobytes() for x, y in zip(ends, ends[1:])], pa.binary()),
                    pa.array([None if s else weight[x:y].astype("<f4").tobytes() for s, x, y in zip(single, ends, ends[1:])], pa.binary()),
                ],
                ["row", "shingles", "weights"],
            )


def weighted_jaccard(a: bytes, a_weights: bytes | None, b: bytes, b_weights: bytes | None) -> float:
    """Sum of smaller weights over sum of larger ones, of two stored shingle sets; two empty sets are equal."""
    x, y = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
    v = np.ones(len(x), np.float32) if a_weights is None else np.frombuffer(a_weights, "<f4")
    w = np.ones(len(y), np.float32) if b_weights is None else np.frombuffer(b_weights, "<f4")
    if not len(x) or not len(y):
        return float(len(x) == len(y))
    at = np.minimum(np.searchsorted(y, x), len(y) - 1)
    common = y[at] == x
    shared = float(np.minimum(v[common], w[at[common]]).sum())
    return shared / (float(v.sum()) + float(w.sum()) - shared)


def _compared(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [batch[c].to_pylist() for c in ("a_shingles", "a_weights", "b_shingles", "b_weights")]
        near = [weighted_jaccard(*pair) >= similarity for pair in zip(*columns)]
        yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))


def _candidate_pairs(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) of rows that share a band, from ``members`` (row, key), and the members of large buckets.

    Small buckets give all their pairs. In a larger one every text is paired
    with the most connected texts: a copy's original shares more bands with the
    others than they share with each other, so it comes first.
    """
    sizes = members.groupBy("key").count().filter("count > 1")
    shared = stored(members.join(sizes, "key"), "shared-bands")
    degree = shared.groupBy("row").agg(F.sum("count").alias("degree"))
    small = shared.filter(F.col("count") <= _SMALL_BUCKET).select("key", "row")
    within = small.select("key", F.col("row").alias("a")).join(small.select("key", F.col("row").alias("b")), "key").filter("a < b")
    large = stored(shared.filter(F.col("count") > _SMALL_BUCKET).join(degree, "row").select("key", "row", "degree"), "large-bands")
    # The maximum of each of several fixed parts of a bucket, so that no task needs a whole bucket.
    centres = (
        large.groupBy("key", F.pmod(F.xxhash64("row"), F.lit(_CENTRES)).alias("part"))
        .agg(F.max(F.struct("degree", "row")).alias("top"))
        .groupBy("key")
        .agg(F.collect_list("top.row").alias("centres"))
    )
    # A text meets the same centres in many bands; gathering them first, at most _CENTRES a band, gives each pair once.
    met = large.join(stored(centres, "band-centres"), "key").groupBy("row").agg(
        F.array_distinct(F.flatten(F.collect_list("centres"))).alias("centres")
    )
    across = met.select("row", F.explode("centres").alias("centre")).filter("row != centre").select(
        F.least("row", "centre").alias("a"), F.greatest("row", "centre").alias("b")
    )
    return within.select("a", "b").unionByName(across).distinct(), large


def near_copies(docs: DataFrame, similarity: float = 0.8, bands: int = 32, rows: int = 5) -> DataFrame:
    """One row per document with the group of nearly equal texts that it belongs to.

    Texts are compared as sets of five-word shingles, a repeated shingle
    weighing more. Those that share a band of their signatures are candidates,
    and candidates whose exact weighted Jaccard similarity reaches
    ``similarity`` are linked. Linked texts form one group, also through others.
    Texts with the same shingles and weights count as one. Where a
    large bucket still holds several groups after a comparison with its most
    connected texts, every pair across these groups that can reach
    ``similarity`` is compared too.

    ``docs`` has doc_id and text and is read twice. Returns doc_id, group_id (the
    smallest doc_id of the group), group_size, kept, true for one row of each
    group, that of the smallest doc_id, and text_key. Texts without words, null
    ones among them, are a group of their own each. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(text_key().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(
        texts.mapInArrow(
            lambda batches: _signed(batches, bands, rows), "row long, doc_id long, content long, bands array<long>"
        ).withColumn("number", F.monotonically_increasing_id()),
        "signatures",
    )
    empty = int(next(_signed(iter([pa.RecordBatch.from_pydict({"row": [0], "doc_id": [0], "text": [""]})]), bands, rows))["content"][0].as_py())
    worded = signed.filter(F.col("content") != empty)
    # One text stands for all with its shingles and weights.
    alike = stored(worded.groupBy("content").agg(F.min("row").alias("first"), F.first("bands").alias("bands")), "distinct-contents")
    pairs, large = _candidate_pairs(alike.select(F.col("first").alias("row"), F.explode("bands").alias("key")))
    pairs = stored(pairs, "candidates")

    asked = pairs.select(F.col("a").alias("row")).union(pairs.select("b")).distinct()
    sets = stored(
        texts.select("row", "text")
        .join(broadcast_if_small(stored(asked, "compared")), "row")
        .mapInArrow(_shingle_sets, "row long, shingles binary, weights binary")
        .dropDuplicates(["row"]),
        "shingles",
    )
    sides = [
        sets.select(F.col("row").alias(s), F.col("shingles").alias(f"{s}_shingles"), F.col("weights").alias(f"{s}_weights"))
        for s in "ab"
    ]

    def linked(pairs: DataFrame) -> DataFrame:
        near = pairs.join(sides[0], "a").join(sides[1], "b").mapInArrow(lambda b: _compared(b, similarity), "a long, b long")
        return stored(near, "links")

    roots = stored(connected_components(linked(pairs), "a", "b").withColumnRenamed("node", "first"), "roots")
    rooted = large.select("key", "row").join(roots, F.col("row") == F.col("first"), "left").select(
        "key", "row", F.coalesce("root", "row").alias("root")
    )
    unsettled = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high")
    apart = stored(rooted.join(unsettled, "key").select("row", "root").distinct(), "unsettled")
    if not apart.isEmpty():
        across = linked(pairs_across(rare_elements(apart.join(sets, "row"), similarity), similarity))
        root_of = [apart.select(F.col("row").alias(s), F.col("root").alias(f"{s}_root")) for s in "ab"]
        joined = across.join(root_of[0], "a").join(root_of[1], "b").select("a_root", "b_root").distinct()
        merged = stored(connected_components(joined, "a_root", "b_root").toDF("root", "merged"), "merged-roots")
        # Texts without a link so far are roots of their own.
        alone = apart.filter("row = root").select(F.col("row").alias("first"), "root")
        roots = roots.unionByName(alone).distinct().join(merged, "root", "left").select(
            "first", F.coalesce("merged", "root").alias("root")
        )
    classes = alike.select("content", "first").join(roots, "first", "left").select(
        "content", F.coalesce("root", "first").alias("class")
    )
    placed = stored(
        signed.drop("bands").join(stored(classes, "classes"), "content", "left")
        .select("number", "row", "doc_id", "class"),
        "classified",
    )
    groups = placed.filter("class is not null").groupBy("class").agg(
        F.count("*").alias("group_size"), F.min(F.struct("doc_id", "number")).alias("keep")
    )
    return placed.join(stored(groups.filter("group_size > 1"), "groups"), "class", "left").select(
        "doc_id",
        F.when(F.col("keep").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("group_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep.number") == F.col("number"), F.lit(True)).alias("kept"),
        F.col("row").alias("text_key"),
    )
