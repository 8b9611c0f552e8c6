"""Exact copies among texts, found by naming blocks and pairs of names instead of comparing hashes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netgauge.llm.tables import stored, text_key
from netgauge.operators.joins import broadcast_if_small

# A key of more rows than this is named by aggregation, so that no task sorts all of its rows.
_FREQUENT = 1_000
# Frequent blocks sent to every task at most, of 4 KB each.
_BROADCAST_KEYS = 5_000
# Stands for the right half of a last, unpaired name.
_MISSING = -(1 << 62)


def _named(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with an integer ``name`` in place of ``keys``; two names are equal exactly when the keys are.

    The smallest ``item`` of a key, a number that no two rows share, names all its
    rows. Rows are sorted by key for that; only the rows of frequent keys are
    aggregated before any shuffle and then joined with their names.
    """
    key_hash = F.xxhash64(*keys)
    counts = rows.groupBy(key_hash.alias("key_hash")).count().filter(F.col("count") > _FREQUENT)
    frequent = stored(counts.select("key_hash"), "frequent-keys")
    if frequent.isEmpty():
        return rows.withColumn("name", F.min("item").over(Window.partitionBy(*keys))).drop(*keys)
    hot = rows.join(broadcast_if_small(frequent), key_hash == F.col("key_hash"), "left_semi")
    names = stored(hot.groupBy(*keys).agg(F.min("item").alias("frequent")), "frequent-names")
    joined = rows.join(broadcast_if_small(names, _BROADCAST_KEYS), keys, "left")
    # Rows that have their name already are groups of one here, without their key.
    alone = F.when(F.col("frequent").isNotNull(), F.col("item"))
    rest = [F.when(F.col("frequent").isNull(), F.col(k)).alias(k) for k in keys]
    joined = joined.select(*[c for c in joined.columns if c not in keys], *rest, alone.alias("alone"))
    named = joined.withColumn("name", F.min("item").over(Window.partitionBy("alone", *keys)))
    return named.withColumn("name", F.coalesce("frequent", "name")).drop("alone", "frequent", *keys)


def exact_copies(docs: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """One row per document with the row that stays of its group of identical texts.

    Each text is cut into blocks of ``block_bytes``. Equal blocks get equal
    integer names, then adjacent pairs of names are named in the same way until
    one name is left per document. Names stand for contents exactly, so the
    result does not rest on a hash being free of collisions.

    ``docs`` has doc_id and text; a null text counts as empty, and other columns
    are ignored. Of equal texts the row with the largest doc_id stays; among
    repeated rows with that doc_id, one of them. Returns doc_id, keep_id,
    group_size, kept, text_sha256 and text_key.
    """
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        text_key().alias("text_key"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"),
        F.coalesce("text", F.lit("")).cast("binary").alias("data"),
    )
    starts = f"sequence(0, greatest(octet_length(data) - 1, 0), {block_bytes})"
    blocks = texts.select(
        "row", "doc_id", "text_key", "text_sha256",
        F.expr(f"size({starts})").alias("blocks"),
        F.posexplode(F.expr(f"transform({starts}, s -> substring(data, s + 1, {block_bytes}))")).alias("pos", "block"),
    ).withColumn("item", F.monotonically_increasing_id())

    level, finished = 0, []
    nodes = stored(_named(blocks, ["block"]), "block-names")
    longest = nodes.agg(F.max("blocks")).first()[0] or 0
    while True:
        done = nodes.filter("blocks = 1").select("row", "doc_id", "text_key", "text_sha256", F.lit(level).alias("level"), "name")
        finished.append(done)
        if longest <= 1:
            break
        pairs = nodes.filter("blocks > 1").groupBy("row", F.expr("pos div 2").cast("int").alias("pos")).agg(
            F.min("doc_id").alias("doc_id"),
            F.min("text_key").alias("text_key"),
            F.min("text_sha256").alias("text_sha256"),
            F.min(F.expr("(blocks + 1) div 2")).cast("int").alias("blocks"),
            F.min("item").alias("item"),
            F.max(F.expr("if(pos % 2 = 0, name, null)")).alias("left"),
            F.coalesce(F.max(F.expr("if(pos % 2 = 1, name, null)")), F.lit(_MISSING)).alias("right"),
        )
        nodes = stored(_named(stored(pairs, "name-pairs"), ["left", "right"]), "pair-names")
        level, longest = level + 1, (longest + 1) // 2

    identified = reduce(DataFrame.unionByName, finished)
    groups = identified.groupBy("level", "name").agg(
        F.count("*").alias("group_size"), F.max(F.struct("doc_id", "row")).alias("keep")
    )
    # Stored, so that both sides of the join are plain shuffles and a large group of copies can be split.
    groups = stored(groups.filter("group_size > 1"), "copy-groups")
    return identified.join(groups, ["level", "name"], "left").select(
        "doc_id",
        F.when(F.col("keep").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep.row") == F.col("row"), F.lit(True)).alias("kept"),
        "text_sha256", "text_key",
    )
