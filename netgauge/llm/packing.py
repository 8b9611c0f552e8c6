"""Packing documents into training sequences by splitting each into pieces of power-of-two length."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netgauge.llm.tables import ship_package, stored
from netgauge.llm.tokens import text_encoder
from netgauge.operators.joins import broadcast_if_small

# Partitions whose pieces are numbered together.
_RANGE = 1000
_ARROW_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("part", pa.int32()), ("place", pa.int64()),
])
_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, part int, place long"


def piece_lengths(n: int, longest: int) -> list[int]:
    """``n`` as pieces of ``longest`` followed by the binary digits of the rest, longest first."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int = 1, longest: int = 2048, known_words: int = 1_000_000
) -> DataFrame:
    """Sequences of at most ``longest`` ids, each one piece of one document, without any padding.

    Every text of ``docs`` (doc_id, text) is encoded with ``tokenizer`` (the
    content of a tokenizer file) and closed with ``end_id``. Its ids are split
    into power-of-two lengths; ``longest`` is a power of two itself. Sequences
    of equal length form a bucket to train on as one batch shape: sequence
    numbers run through the buckets, longest first, without gaps. Returns
    doc_id, start, length, ids (little-endian unsigned 32-bit), doc_tokens,
    sequence_id and offset (0: a sequence holds one piece).

    Every Python worker remembers the ids of up to ``known_words`` words, at about
    200 bytes each; fewer take less memory and more time.

    A null or empty text packs its end id alone. Repeated rows are packed each
    on their own, and other columns are ignored.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    ship_package(docs.sparkSession)
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = text_encoder(tokenizer, known_words), TaskContext.get().partitionId()
        placed: dict[int, int] = {}
        for batch in batches:
            columns = [[] for _ in _ARROW_SCHEMA]
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"])):
                ids += end
                n = len(ids) // 4
                lengths = piece_lengths(n, longest)
                starts = [0, *accumulate(lengths[:-1])]
                for length in lengths:
                    placed[length] = placed.get(length, -1) + 1
                    columns[6].append(placed[length])
                columns[0] += [doc_id] * len(lengths)
                columns[1] += starts
                columns[2] += lengths
                columns[3] += [ids[4 * a : 4 * (a + length)] for a, length in zip(starts, lengths)]
                columns[4] += [n] * len(lengths)
            columns[5] = [part] * len(columns[0])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, _ARROW_SCHEMA)], schema=_ARROW_SCHEMA
            )

    cut = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pieces, _SCHEMA), "pieces")
    # Pieces of equal length are numbered across partitions: first across ranges of partitions, then within each range.
    counts = stored(
        cut.groupBy("part", "length").count().withColumn("range", F.floor(F.col("part") / _RANGE)), "piece-counts"
    )
    before = Window.orderBy(F.desc("length"), "range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy("length", "range").agg(F.sum("count").alias("count")).select(
        "length", "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("range_first")
    )
    within = Window.partitionBy("length", "range").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.withColumn("earlier", F.coalesce(F.sum("count").over(within), F.lit(0))).join(ranges, ["length", "range"]).select(
        "part", "length", (F.col("range_first") + F.col("earlier")).alias("first")
    )
    return cut.join(broadcast_if_small(stored(firsts, "piece-firsts")), ["part", "length"]).select(
        "doc_id", "start", "length", "ids", "doc_tokens",
        (F.col("first") + F.col("place")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
    )
