"""The corpus jobs over a data folder, each returning one row per document, piece or page."""

from __future__ import annotations

import os
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netgauge.llm.copies import exact_copies
from netgauge.llm.mixing import mix_sources
from netgauge.llm.near_copies import near_copies
from netgauge.llm.packing import pack_documents
from netgauge.llm.page_text import extract_main_text
from netgauge.llm.sharding import assign_shards
from netgauge.llm.tables import read_corpus
from netgauge.llm.token_store import map_stored_documents, write_token_store
from netgauge.llm.tokens import tokenizer_json
from netgauge.llm.toxicity import score_toxicity, train_toxicity
from netgauge.llm.url_rules import judge_urls
from netgauge.session import new_work_dir


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document and the training sequence that holds it."""
    packed = pack_documents(read_corpus(spark, data_dir, "documents"), tokenizer_json())
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in eight contiguous shards of near-equal bytes."""
    return assign_shards(read_corpus(spark, data_dir, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def held_out():
    """Whether a document's label is kept for checking the classifier: one in five, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from the labels of the documents that are not held out."""
    docs = read_corpus(spark, data_dir, "documents")
    model, _ = train_toxicity(docs, read_corpus(spark, data_dir, "labels").filter(~held_out()))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of nearly equal texts."""
    return near_copies(read_corpus(spark, data_dir, "documents")).drop("text_key")


def stored_token_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus written as packed token ids, and every document's place and checksum read back from the files."""
    path = os.path.join(new_work_dir(spark, "tokens"), "store")
    write_token_store(read_corpus(spark, data_dir, "documents"), path, tokenizer_json())
    return map_stored_documents(
        spark, path, "doc_id long, start long, n_tokens long, ids_crc32 long",
        lambda doc_id, start, ids: (doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())),
    )


# Rows with one text are copies; the one with the largest doc_id stays.
EXACT_COPY_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of identical texts and the row that stays of it."""
    return exact_copies(read_corpus(spark, data_dir, "documents")).drop("text_key")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix takes that weighs sources 3, 1, 2 in turn."""
    return mix_sources(read_corpus(spark, data_dir, "documents"), weights=(3, 1, 2), share=1.5).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


# Which pages a crawl wants, by host and path; a longer rule overrides a shorter one.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep every web page by its address."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_corpus(spark, data_dir, "pages"), rules)
