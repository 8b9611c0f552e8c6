"""Connected components of a graph held as an edge table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netgauge.session import new_work_dir


def _settled(edges: DataFrame, path: str) -> tuple[DataFrame, tuple]:
    """``edges`` without repeats, written to ``path`` and read back, with a summary that changes when they do."""
    edges.distinct().write.parquet(path)
    stored = edges.sparkSession.read.schema(edges.schema).parquet(path)
    mixed = F.xxhash64("node", "root").cast("decimal(20,0)")
    return stored, tuple(stored.agg(F.count("*"), F.sum(mixed)).first())


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``root`` for every node with an edge; ``root`` is its component's smallest node.

    Each round links every node's larger neighbours to its smallest one, then
    its smaller neighbours and itself. Components shrink to stars in a number of
    rounds that grows with the logarithm of their size. Every round is stored in
    the shared work folder, so plans stay short and a lost executor costs a
    re-read. Edges with a null end are ignored; a node linked only to itself is
    its own root.
    """
    folder = new_work_dir(edges.sparkSession, "components")
    a, b = F.col(left), F.col(right)
    given = edges.filter(a.isNotNull() & b.isNotNull()).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    current, summary = _settled(given, os.path.join(folder, "round-0"))
    step = 0
    while True:
        step += 1
        # A node's smallest neighbour, itself included, takes over its larger neighbours.
        both = current.select("node", F.col("root").alias("other")).unionByName(
            current.select(F.col("root").alias("node"), F.col("node").alias("other"))
        )
        smallest = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("smallest"))
        grown = both.filter("other > node").join(smallest, "node").select(
            F.col("other").alias("node"), F.col("smallest").alias("root")
        )
        kept = current.filter("node = root")
        grown, _ = _settled(grown.unionByName(kept), os.path.join(folder, f"round-{step}-large"))
        # A node's smallest neighbour takes over the node and its other smaller neighbours.
        lowest = grown.groupBy("node").agg(F.min("root").alias("smallest"))
        moved = grown.join(lowest, "node").select(F.col("root").alias("node"), F.col("smallest").alias("root"))
        next_edges = moved.unionByName(lowest.select("node", F.col("smallest").alias("root")))
        current, changed = _settled(next_edges, os.path.join(folder, f"round-{step}"))
        if changed == summary:
            return current.groupBy("node").agg(F.min("root").alias("root"))
        summary = changed
