"""A Merkle manifest of a corpus: every document's digest, folded into one root, in an append log.

Each group of documents (a language, say) has a tree: every eight consecutive
nodes of a level are hashed into one node of the next, until one is left. Nodes
are logged in the order in which they are completed, so a subtree is one piece
of the log, and a node's position follows from the number of leaves alone.
Builders each complete the nodes above 4,096 neighbours, in rounds until every
tree has its root. These roots, in the order of their groups, are the leaves of
one more tree, whose root stands for the whole corpus.
"""

from __future__ import annotations

import os
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netgauge.llm.tables import ship_package, shuffle_partitions, stored

ARITY = 8
LEVELS = 4  # completed by one builder
BLOCK = ARITY**LEVELS
_LOG = "tree string, n long, block long, level int, place long, position long, digest string"
_ABOVE = "tree string, level int, place long, above array<string>"
_CHECKED = "tree string, doc_id long, leaf string, proof_sha256 string, folded_root string"


def digest(text: str) -> str:
    """The lowercase hex SHA-256 of a text."""
    return sha256(text.encode()).hexdigest()


def row_digest(*columns: str) -> Column:
    """A digest of a row's values, each with its length in bytes, so that no two rows give the same text."""
    values = [F.col(c).cast("string") for c in columns]
    parts = [F.when(v.isNull(), "-").otherwise(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v)) for v in values]
    return F.sha2(F.concat(*parts), 256)


def height(n: int) -> int:
    """Levels above the leaves of a tree with ``n`` leaves."""
    levels = 0
    while ARITY**levels < n:
        levels += 1
    return levels


def log_position(level: int, place: int, n: int) -> int:
    """Where the log of a tree with ``n`` leaves holds the node at ``place`` of ``level``, all counted from 0.

    Before a leaf come the leaves to its left and the nodes that these complete.
    A node follows its last leaf and the lower nodes completed with it.
    """
    last = min((place + 1) * ARITY**level, n) - 1
    position, full = last + level, last // ARITY
    while full:
        position, full = position + full, full // ARITY
    return position


def _tree_name(group: str) -> Column:
    # Sorts as the groups do, with a null group first.
    return F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with their ``place`` in their tree by ``order`` and the tree's number of leaves ``n``."""
    by = ["tree", *order]
    ranged = nodes.repartitionByRange(shuffle_partitions(nodes.sparkSession), *by).sortWithinPartitions(*by)
    # This id counts up within each sorted range, and its upper bits number the range.
    rows = stored(ranged.withColumn("at", F.monotonically_increasing_id()), "manifest-order")
    rows = rows.withColumn("part", F.shiftright("at", 33))
    spans = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.select("tree", "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("n"))
    return rows.join(spans, ["tree", "part"]).select(*nodes.columns, "n", (F.col("at") + F.col("shift")).alias("place"))


def _write_trees(nodes: DataFrame, folder: str) -> DataFrame:
    """Log the trees over ``nodes`` (tree, n, place, digest), a table per round of builders; returns their roots."""
    spark, roots, round_no = nodes.sparkSession, None, 0
    while True:
        base = round_no * LEVELS

        def complete(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("place")
            tree, n, block = rows["tree"].iloc[0], int(rows["n"].iloc[0]), int(rows["block"].iloc[0])
            level, first, run, log = base, block * BLOCK, rows["digest"].tolist(), []
            while True:
                log += [(tree, n, block, level, first + i, log_position(level, first + i, n), d) for i, d in enumerate(run)]
                if level == min(base + LEVELS, height(n)):
                    break
                level, first = level + 1, first // ARITY
                run = [digest("".join(run[i : i + ARITY])) for i in range(0, len(run), ARITY)]
            return pd.DataFrame(sorted(log, key=lambda node: node[5]), columns=[c.split()[0] for c in _LOG.split(", ")])

        path = os.path.join(folder, f"round={round_no}")
        blocks = nodes.select("tree", "n", "place", "digest", F.expr(f"place div {BLOCK}").alias("block"))
        blocks.groupBy("tree", "block").applyInPandas(complete, _LOG).write.parquet(path)
        log, reach = spark.read.schema(_LOG).parquet(path), BLOCK ** (round_no + 1)
        # The last node of a log is its tree's root.
        last = log.where(F.col("n") <= reach).groupBy("tree").agg(F.max_by(F.struct("level", "digest"), "position").alias("root"))
        roots = last if roots is None else roots.unionByName(last)
        nodes = log.where((F.col("n") > reach) & (F.col("level") == base + LEVELS))
        if nodes.isEmpty():
            return roots.select("tree", "root.*")
        round_no += 1


def write_manifest(docs: DataFrame, path: str, columns: list[str], group: str = "lang") -> None:
    """Write the manifest of ``docs`` to the new folder ``path``: a tree per value of ``group``, its leaves by doc_id.

    A leaf is the ``row_digest`` of ``columns``. A null group comes first and is
    a group of its own, a null doc_id comes first in its group, and rows that
    share a doc_id follow each other by digest. Other columns are ignored. No
    rows give a manifest without a root.
    """
    ship_package(docs.sparkSession)
    leaves = docs.select(_tree_name(group).alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), row_digest(*columns).alias("digest"))
    leaves = stored(_placed(stored(leaves, "manifest-leaves"), "doc_id", "digest"), "manifest-places")
    leaves.write.parquet(os.path.join(path, "leaves"))
    subroots = _write_trees(leaves, os.path.join(path, "groups"))
    tops = _placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "level", "digest"), "name")
    tops.write.parquet(os.path.join(path, "subroots"))
    _write_trees(docs.sparkSession.read.parquet(os.path.join(path, "subroots")), os.path.join(path, "corpus"))


def _sibling_lists(log: pd.DataFrame) -> dict[int, list[str]]:
    """For each lowest node of one builder's log: the nodes hashed before and after it, level by level up to the root."""
    log = log.sort_values("position")
    base, top = int(log["level"].min()), int(log["level"].max())
    nodes, above = log["digest"].tolist(), [a for a in log["above"] if a is not None][0]
    lowest = -(-int(log["n"].iloc[0]) // ARITY**base)  # the leaves of the tree from this round on
    first = int(log["block"].iloc[0]) * BLOCK
    start, count = log_position(0, first, lowest), int((log["level"] == base).sum())
    paths: dict[int, list[str]] = {first + i: [] for i in range(count)}
    for level in range(top - base):
        steps, width = {}, ARITY**level
        for left in range(first // width, -(-(first + count) // width), ARITY):
            places = range(left, min(left + ARITY, -(-lowest // width)))
            run = [nodes[log_position(level, p, lowest) - start] for p in places]
            steps |= {p: ("".join(run[:i]), "".join(run[i + 1 :])) for i, p in enumerate(places)}
        for place, path in paths.items():
            path += steps[place // width]
    return {place: [*path, *above] for place, path in paths.items()}


def _lowest_siblings(log: DataFrame, above: DataFrame) -> DataFrame:
    """The siblings up to the root of the lowest nodes of a round's ``log``, from those of its highest ones."""

    def extract(rows: pd.DataFrame) -> pd.DataFrame:
        found = _sibling_lists(rows)
        return pd.DataFrame({"tree": rows["tree"].iloc[0], "level": int(rows["level"].min()), "place": list(found), "above": list(found.values())})

    return log.join(above, ["tree", "level", "place"], "left").groupBy("tree", "block").applyInPandas(extract, _ABOVE)


def _rounds(spark: SparkSession, folder: str, above: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The first round of a folder's log, and the siblings of its highest nodes; ``above`` has those of the roots."""
    log = spark.read.schema(_LOG + ", round int").parquet(folder)
    for number in range(log.agg(F.max("round")).first()[0] or 0, 0, -1):
        above = stored(above.unionByName(_lowest_siblings(log.where(F.col("round") == number).drop("round"), above)), "manifest-above")
    return log.where("round = 0").drop("round"), above


def _numbered(rows: DataFrame) -> DataFrame:
    return rows.withColumn("again", F.row_number().over(Window.partitionBy("tree", "doc_id").orderBy("digest")))


def check_documents(spark: SparkSession, path: str, presented: DataFrame, columns: list[str], group: str = "lang") -> DataFrame:
    """Prove every document of a manifest, and fold the root again from the documents presented now.

    Returns doc_id, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (of the
    siblings on the way to the root, level by level and left to right), the
    ``folded_root`` that the presented row gives with these siblings, and
    whether it is ``verified``, so equal to the root. Presented rows are found
    by group and doc_id; of a repeated doc_id they are taken in the order of
    their digests. A document that is no longer presented has a null folded
    root and is not verified; presented rows that the manifest lacks are ignored.
    """
    ship_package(spark)
    top_root = spark.createDataFrame([("", [])], "tree string, above array<string>")
    tops = spark.read.parquet(os.path.join(path, "subroots"))
    corpus_log = spark.read.schema(_LOG).parquet(os.path.join(path, "corpus"))
    last = corpus_log.orderBy(F.desc("position")).limit(1)
    root = [row["digest"] for row in last.collect()]
    first_round, above = _rounds(
        spark, os.path.join(path, "corpus"), last.join(top_root, "tree").select("tree", "level", "place", "above")
    )
    of_group = _lowest_siblings(first_round, above).select("place", "above")
    subroots = tops.join(of_group, "place").select(F.col("name").alias("tree"), "level", F.lit(0).cast("long").alias("place"), "above")
    log, above = _rounds(spark, os.path.join(path, "groups"), stored(subroots, "manifest-above"))

    now = presented.select(_tree_name(group).alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), row_digest(*columns).alias("digest"))
    now = _numbered(stored(now, "manifest-presented")).withColumnsRenamed({"digest": "shown", "doc_id": "of_doc", "tree": "of_tree", "again": "nth"})
    leaves = _numbered(spark.read.parquet(os.path.join(path, "leaves")))
    same = (F.col("tree") == F.col("of_tree")) & F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("again") == F.col("nth"))
    claims = leaves.join(now, same, "left").select("tree", F.expr(f"place div {BLOCK}").alias("block"), "place", "doc_id", "digest", "shown")

    def prove(nodes: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        siblings, out = _sibling_lists(nodes), []
        for tree, place, doc_id, leaf, shown in zip(*(rows[c] for c in ("tree", "place", "doc_id", "digest", "shown"))):
            path = siblings[place]
            folded = shown if isinstance(shown, str) else None
            if folded is not None:
                for before, after in zip(path[::2], path[1::2]):
                    folded = digest(before + folded + after)
            out.append((tree, doc_id, leaf, digest("".join(path)), folded))
        return pd.DataFrame(out, columns=[c.split()[0] for c in _CHECKED.split(", ")]).astype({"doc_id": rows["doc_id"].dtype})

    pieces = log.join(above, ["tree", "level", "place"], "left").groupBy("tree", "block")
    checked = pieces.cogroup(claims.groupBy("tree", "block")).applyInPandas(prove, _CHECKED)
    whole = F.lit(root[0] if root else None).cast("string")
    return checked.join(tops.select(F.col("name").alias("tree"), F.col("digest").alias("subroot")), "tree").select(
        "doc_id", "leaf", "subroot", whole.alias("root"), "proof_sha256", "folded_root",
        F.coalesce(F.col("folded_root") == whole, F.lit(False)).alias("verified"),
    )


def read_proof(spark: SparkSession, path: str, group: str | None, doc_id: int) -> list[str]:
    """The siblings that lead from one document to its group's root, read from the log by their positions."""
    name = "" if group is None else f"={group}"
    leaf = spark.read.parquet(os.path.join(path, "leaves")).where((F.col("tree") == name) & (F.col("doc_id") == doc_id)).orderBy("place").first()
    if leaf is None:
        raise KeyError(doc_id)
    positions, place = [], leaf.place
    for level in range(height(leaf.n)):
        left, width = place - place % ARITY, -(-leaf.n // ARITY**level)
        positions += [log_position(level, p, leaf.n) for p in range(left, min(left + ARITY, width)) if p != place]
        place //= ARITY
    log = spark.read.schema(_LOG).parquet(os.path.join(path, "groups"))
    # A node that ends a round also starts the next, so it is found twice.
    found = dict(log.where((F.col("tree") == name) & F.col("position").isin(positions)).select("position", "digest").collect())
    return [found[p] for p in positions]
