"""From raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netgauge.llm.copies import exact_copies
from netgauge.llm.mixing import mix_sources
from netgauge.llm.near_copies import near_copies
from netgauge.llm.packing import pack_documents
from netgauge.llm.queries import held_out
from netgauge.llm.tables import read_corpus, small_batches, stored, text_key
from netgauge.llm.tokens import tokenizer_json
from netgauge.llm.toxicity import score_toxicity, train_toxicity
from netgauge.operators.joins import broadcast_if_small
from netgauge.session import new_work_dir


def _spare(docs: DataFrame, name: str) -> str:
    """A column name like ``name`` that ``docs`` does not have."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _decided(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """``docs``, named document, joined with ``decisions`` (doc_id, text_key, ...), named decision, as ``how`` says."""
    decisions = broadcast_if_small(stored(decisions, "decisions").alias("decision"))
    same = F.col("document.doc_id").eqNullSafe(F.col("decision.doc_id")) & (text_key("document.text") == F.col("decision.text_key"))
    return docs.alias("document").join(decisions, same, how)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below their language's threshold.

    Null and empty texts stay, and repeated rows share their fate.
    """
    model, thresholds = train_toxicity(docs, read_corpus(spark, sf_dir, "labels").filter(~held_out()))
    limit = F.lit(thresholds[None])
    for lang, value in thresholds.items():
        if lang is not None:
            limit = F.when(F.col("lang") == lang, F.lit(value)).otherwise(limit)
    own = _spare(docs, "score")  # keeps a document column of the score's name
    scored = score_toxicity(docs.withColumnsRenamed({c: own for c in docs.columns if c.lower() == "score"}), model)
    kept = scored.filter(F.col("score") < limit)
    return kept.select([F.col(own).alias(c) if c.lower() == "score" else F.col(f"`{c}`") for c in docs.columns])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same text.

    Null and empty texts are the same. Of rows repeated with their id one stays.
    """
    found = stored(exact_copies(docs).filter("not kept").select("doc_id", "text_key", "keep_id"), "exact-copies")
    same_id = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    rest = _decided(docs, found.filter(~same_id).select("doc_id", "text_key").distinct(), "left_anti")
    # Rows repeated with their id cannot be told apart by it: one of each stays.
    repeated = found.filter(same_id).select("doc_id", "text_key").distinct()
    if repeated.isEmpty():
        return rest
    one_each = _decided(rest, repeated, "left_semi").dropDuplicates(["doc_id", "text"])
    return _decided(rest, repeated, "left_anti").unionByName(one_each)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of nearly equal texts. Texts without words resemble nothing and stay."""
    return _decided(docs, near_copies(docs).filter("not kept").select("doc_id", "text_key").distinct(), "left_anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, none, once or twice.

    Rows without a source form a source of their own. Rows repeated with their
    id are taken equally often.
    """
    copies = mix_sources(docs).filter("copies > 0").groupBy("doc_id", "text_key").agg(F.max("copies").alias("copies"))
    number = _spare(docs, "copy")
    taken = _decided(docs, copies, "inner")
    each = F.explode(F.sequence(F.lit(1), F.col("decision.copies"))).alias(number)
    return taken.select(*[F.col(f"document.`{c}`") for c in docs.columns], each).drop(number)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of power-of-two length with their token ids. Null and empty texts give their end id alone."""
    # Workers live on between stages, so what they remember adds to the other stages' memory.
    return pack_documents(docs, tokenizer_json(), known_words=200_000)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of a data folder's ``documents``, every stage stored in the shared work folder."""
    folder = new_work_dir(spark, "pipeline")
    docs = read_corpus(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage-{number}")
        with small_batches(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
