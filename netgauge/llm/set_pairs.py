"""Pairs of similar sets: joined on their rarest elements within neighbouring lengths."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netgauge.llm.tables import stored


def length_class(total: Column, similarity: float) -> Column:
    """The class of a set's total weight: sets two classes apart cannot reach ``similarity``."""
    return F.floor(F.log(total) / -math.log(similarity * (1 - 1e-6))).cast("int")


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per set and element, with the element's weight and the set's total."""
    for batch in batches:
        for row, root, elements, weights in zip(*(batch[c].to_pylist() for c in ("row", "root", "shingles", "weights"))):
            element = np.frombuffer(elements, "<u4").astype(np.int64)
            n = len(element)
            weight = np.ones(n, np.float32) if weights is None else np.frombuffer(weights, "<f4")
            columns = [np.full(n, row), np.full(n, root), element, weight.astype(float), np.full(n, weight.sum(dtype=float))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "root", "shingle", "weight", "total"])


def rare_elements(sets: DataFrame, similarity: float) -> DataFrame:
    """The rarest elements of each set, one of which it shares with any other set that is ``similarity`` alike.

    ``sets`` has row, root, shingles (sorted unsigned 32-bit integers) and weights
    (32-bit floats, null: all 1). The rarest are those that together weigh just
    over ``1 - similarity`` of the set. Returns shingle, row, root, total and
    rest, the weight from that element on.
    """
    listed = stored(
        sets.mapInArrow(_listed, "row long, root long, shingle long, weight double, total double"), "listed-elements"
    )
    rarest_first = Window.partitionBy("row").orderBy("count", "shingle").rowsBetween(Window.unboundedPreceding, -1)
    return stored(
        listed.join(listed.groupBy("shingle").count(), "shingle")
        .withColumn("before", F.coalesce(F.sum("weight").over(rarest_first), F.lit(0.0)))
        .filter((F.col("count") > 1) & (F.col("before") <= (1 - similarity + 1e-6) * F.col("total")))
        .select("shingle", "row", "root", "total", (F.col("total") - F.col("before")).alias("rest")),
        "rare-elements",
    )


def pairs_across(rare: DataFrame, similarity: float) -> DataFrame:
    """All pairs (a, b) of sets with different roots that can reach ``similarity``, from their ``rare_elements``.

    Sets meet within their length class and its neighbours. An element's sets of
    its most frequent root are not paired with each other, so a large settled
    group costs only its comparison with the few sets outside it.
    """
    homes = rare.groupBy("shingle", "root").count().groupBy("shingle").agg(
        F.max(F.struct("count", "root"))["root"].alias("home"), F.count("*").alias("roots")
    )
    met = stored(
        rare.join(homes.filter("roots > 1"), "shingle").withColumn("class", length_class(F.col("total"), similarity)),
        "mixed-elements",
    )
    near = F.explode(F.array(*[F.col("class") + i for i in (-1, 0, 1)]))
    a, b = met.filter("root != home").withColumn("near", near).alias("a"), met.alias("b")
    # From the first element that two sets share, neither can share more than the rest of its weight.
    needed = (similarity / (1 + similarity) - 1e-6) * (F.col("a.total") + F.col("b.total"))
    in_reach = F.least("a.rest", "b.rest") >= needed
    same = (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.near") == F.col("b.class"))
    return (
        a.join(b, same & (F.col("a.root") != F.col("b.root")) & in_reach)
        .select(F.least("a.row", "b.row").alias("a"), F.greatest("a.row", "b.row").alias("b"))
        .distinct()
    )
