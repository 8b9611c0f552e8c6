"""Contiguous shards of near-equal bytes, cut from a running total over the whole corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netgauge.llm.tables import ship_package, shuffle_partitions, stored


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """The shard of every document: doc_id order cut into ``shards`` runs of near-equal bytes.

    A document's size is its text's UTF-8 bytes plus 1, so that null and empty
    texts count too. It goes to the shard that holds the middle of its bytes,
    which keeps every shard within one document of the target. Returns doc_id,
    size, text_crc32, shard and slot, the place in the shard counted from 0.

    Rows are sorted in ranges; only each range's totals are brought together.
    Repeated doc_ids keep one place each, a null doc_id comes first, and other
    columns are ignored.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )

    def running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, rows_before, bytes_before = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            sizes, n = batch["size"].to_numpy(), batch.num_rows
            ends = bytes_before + np.cumsum(sizes)
            added = (np.full(n, part, np.int32), rows_before + np.arange(n), ends - sizes)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *map(pa.array, added)], [*batch.schema.names, "part", "row", "before"]
            )
            if n:
                rows_before, bytes_before = rows_before + n, int(ends[-1])

    order = ["doc_id", "text_crc32", "size"]
    ranged = rows.repartitionByRange(shuffle_partitions(docs.sparkSession), *order).sortWithinPartitions(*order)
    placed = stored(
        ranged.mapInArrow(running, "doc_id long, size long, text_crc32 long, part int, row long, before long"), "ranges"
    )
    totals = placed.groupBy("part").agg(F.count("*").alias("n"), F.sum("size").alias("size")).orderBy("part").collect()
    total = sum(t.size for t in totals)
    starts, n_before, size_before = [], 0, 0
    for t in totals:
        starts.append((t.part, n_before, size_before))
        n_before, size_before = n_before + t.n, size_before + t.size
    offsets = docs.sparkSession.createDataFrame(starts, "part int, rows_before long, bytes_before long")
    middle = F.col("before") + F.col("bytes_before") + F.expr("size div 2")
    everywhere = placed.join(F.broadcast(offsets), "part").select(
        "doc_id", "size", "text_crc32",
        (F.col("row") + F.col("rows_before")).alias("row"),
        # 128-bit decimals: total bytes times shards may exceed a long.
        F.floor(middle.cast("decimal(28,0)") * shards / F.lit(max(total, 1)).cast("decimal(20,0)")).cast("int").alias("shard"),
    )
    firsts = everywhere.groupBy("shard").agg(F.min("row").alias("first_row"))
    return everywhere.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot")
    )
