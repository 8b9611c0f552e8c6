"""The pipeline and each of its stages on made-up documents, some of them with column names that the stages use themselves."""

import os

import numpy as np
import pytest

import corpus_pipeline as pipeline

WORDS = "river stone amber cloud meadow lantern copper winter garden silver harbor candle forest marble thunder willow".split()
CLASHING = ["score", "of_doc", "of_text", "mix_copy", "mix_copies", "copies", "copy", "text_key", "document", "decision"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} int" for c in CLASHING)


def prose(n: int, seed: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"{rng.choice(WORDS)}{rng.integers(90)}" for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents; "vile" stands for the words of a toxic text."""
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: prose(60, i) for i in range(200)} | {i: prose(30, i) + " vile" * 12 for i in range(200, 300)}
    texts |= {300: texts[1], 301: texts[2] + " end", 302: None, 303: "", 304: "!?", 305: prose(5_000, 305)}
    rows = [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 2}", 0, *range(len(CLASHING))) for i, t in texts.items()]
    rows += [rows[3], rows[3], (None, "no id here", None, None, None, *range(len(CLASHING)))]
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(path, "documents.parquet"))
    labels = [(i, 1, int(i >= 200)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(path, "labels.parquet"))
    return path


def test_stages_keep_clean_documents_and_all_their_columns(spark, folder):
    docs, seen = spark.read.parquet(os.path.join(folder, "documents.parquet")), {}
    for (name, stage), number in zip(pipeline.STAGES[:4], range(4)):
        path = os.path.join(folder, f"after-{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")], name
        rows = docs.collect()
        assert all(tuple(r)[5:] == tuple(range(len(CLASHING))) for r in rows), name
        seen[name] = sorted((r.doc_id for r in rows), key=repr)
    toxic, exact, near = seen["toxicity"], set(seen["exact copies"]), set(seen["near copies"])
    assert not set(range(200, 300)) & set(toxic) and len(toxic) == 209
    assert len(seen["exact copies"]) == 205 and {1, 300} - exact == {1} and len({302, 303} & exact) == 1
    assert exact - near == {301} or exact - near == {2}
    assert set(seen["source mix"]) <= near and len(seen["source mix"]) > len(near)


def test_whole_pipeline_and_an_empty_corpus(spark, folder, scratch):
    packed = pipeline.run(spark, folder)
    assert packed.count() > 200 and {"doc_id", "sequence_id", "ids"} <= set(packed.columns)
    for table in ("documents", "labels"):
        spark.read.parquet(os.path.join(folder, f"{table}.parquet")).limit(0).write.parquet(os.path.join(scratch, f"{table}.parquet"))
    assert pipeline.run(spark, scratch).count() == 0
