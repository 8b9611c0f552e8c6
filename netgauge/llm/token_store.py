"""A corpus as bit-packed token ids: written in document order, read back by document or by position.

A store is a Parquet table of blocks. A block holds the ids of consecutive
whole documents, each id in the fewest bits that fit the vocabulary: id ``i``
of a block takes bits ``i * bits`` to ``(i + 1) * bits`` of ``packed``, lowest
bit first. ``first_id`` is the block's position within its part, and parts
follow each other, so any id is found by arithmetic and unpacked with numpy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netgauge.llm.tables import ship_package, shuffle_partitions, small_batches
from netgauge.llm.tokens import text_encoder

BLOCK_SCHEMA = (
    "part int, first_id long, n_ids long, bits int, doc_ids array<long>, lengths array<long>, packed binary"
)
_ARROW_SCHEMA = pa.schema([
    ("part", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int64()), ("bits", pa.int32()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("packed", pa.binary()),
])


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Ids below ``2**bits`` at a fixed width, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    out = []
    for i in range(0, len(ids), 1 << 16):  # a multiple of 8 ids ends on a whole byte
        spread = ids[i : i + (1 << 16), None] >> np.arange(bits, dtype=np.uint32) & 1
        out.append(np.packbits(spread.astype(np.uint8), bitorder="little").tobytes())
    return b"".join(out)


def unpack_ids(packed: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start`` of a packed block."""
    if bits in (8, 16, 32):
        return np.frombuffer(packed, f"<u{bits // 8}", count, start * bits // 8).astype("<u4")
    out = np.zeros(count, "<u4")
    for i in range(0, count, 1 << 16):
        n = min(count - i, 1 << 16)
        first, shift = divmod((start + i) * bits, 8)
        data = np.frombuffer(packed, np.uint8, (shift + n * bits + 7) // 8, first)
        spread = np.unpackbits(data, bitorder="little")[shift : shift + n * bits].reshape(n, bits)
        out[i : i + n] = (spread.astype(np.uint32) << np.arange(bits, dtype=np.uint32)).sum(axis=1, dtype=np.uint32)
    return out


def write_token_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, block_ids: int = 1 << 18) -> None:
    """Encode every text of ``docs`` (doc_id, text), append ``end_id``, and store the ids in ascending doc_id order.

    ``tokenizer`` is the content of a tokenizer file. A null or empty text
    stores only the end id. Repeated doc_ids are stored once per row, a null
    doc_id comes first, and other columns are ignored. A block closes after
    ``block_ids`` ids; a longer document makes a longer block.
    """
    ship_package(docs.sparkSession)
    bits = max(text_encoder(tokenizer).vocab_size - 1, end_id, 1).bit_length()
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = text_encoder(tokenizer), TaskContext.get().partitionId()
        doc_ids, held, waiting, before = [], [], 0, 0

        def block() -> pa.RecordBatch:
            packed = pack_ids(np.frombuffer(b"".join(held), "<u4"), bits)
            row = [part, before, waiting, bits, doc_ids, [len(x) // 4 for x in held], packed]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _ARROW_SCHEMA)], schema=_ARROW_SCHEMA)

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"])):
                doc_ids.append(doc_id)
                held.append(ids + end)
                waiting += len(ids) // 4 + 1
                if waiting >= block_ids:
                    yield block()
                    doc_ids, held, waiting, before = [], [], 0, before + waiting
        if held:
            yield block()

    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange(shuffle_partitions(docs.sparkSession), "doc_id")
        .sortWithinPartitions("doc_id")
    )
    with small_batches(docs.sparkSession):
        ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)


def part_starts(spark: SparkSession, path: str) -> dict[int, int]:
    """Ids stored before each part; one entry per written partition."""
    totals = spark.read.schema(BLOCK_SCHEMA).parquet(path).groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part")
    starts, before = {}, 0
    for part, n in totals.collect():
        starts[part] = before
        before += n
    return starts


def map_stored_documents(
    spark: SparkSession, path: str, schema: str, row: Callable[[int | None, int, np.ndarray], tuple]
) -> DataFrame:
    """One row per stored document: ``row(doc_id, start, ids)``, ``start`` counting the ids of all documents before it."""
    ship_package(spark)
    starts = part_starts(spark, path)
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    arrow_types = spark.createDataFrame([], schema).schema

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow_schema = to_arrow_schema(arrow_types)
        for batch in batches:
            for i in range(batch.num_rows):
                block = {name: batch[name][i].as_py() for name in batch.schema.names}
                ids = unpack_ids(block["packed"], block["bits"], 0, block["n_ids"])
                ends = np.cumsum(block["lengths"])
                before = starts[block["part"]] + block["first_id"]
                rows = [
                    row(doc_id, before + end - n, ids[end - n : end])
                    for doc_id, n, end in zip(block["doc_ids"], block["lengths"], ends.tolist())
                ]
                columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), arrow_schema)]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return blocks.mapInArrow(documents, schema)


def read_token_span(spark: SparkSession, path: str, start: int, count: int) -> np.ndarray:
    """``count`` ids from global position ``start``, reading only the blocks that hold them."""
    held = [(part, before) for part, before in part_starts(spark, path).items() if before < start + count]
    # The part that holds ``start`` is the last one to begin at or before it.
    held = held[max((i for i, (_, before) in enumerate(held) if before <= start), default=0) :]
    if not held or count < 1:
        return np.zeros(0, "<u4")
    parts = spark.createDataFrame(held, "part int, before long")
    first = F.col("before") + F.col("first_id")
    blocks = (
        spark.read.schema(BLOCK_SCHEMA).parquet(path)
        .filter(F.col("part").between(held[0][0], held[-1][0]))
        .join(F.broadcast(parts), "part")
        .filter((first < start + count) & (first + F.col("n_ids") > start))
        .select(first.alias("first"), "n_ids", "bits", "packed")
    )
    found = []
    for b in blocks.orderBy("first").collect():
        a, z = max(start, b["first"]), min(start + count, b["first"] + b.n_ids)
        found.append(unpack_ids(bytes(b.packed), b.bits, a - b["first"], z - a))
    return np.concatenate(found) if found else np.zeros(0, "<u4")
