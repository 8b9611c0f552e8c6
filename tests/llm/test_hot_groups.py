"""One text or block that dominates a table, long training texts, and single ids of a store of many parts."""

import os

import numpy as np

from netgauge.llm.copies import exact_copies
from netgauge.llm.token_store import map_stored_documents, read_token_span, write_token_store
from netgauge.llm.tokens import tokenizer_json
from netgauge.llm.toxicity import score_toxicity, train_toxicity


def test_one_text_dominates(spark):
    rows = [(i, "same text" if i % 3 else f"text {i // 6}") for i in range(12_000)] + [(-1, None), (-2, "")]
    found = exact_copies(spark.createDataFrame(rows, "doc_id long, text string"), block_bytes=4).toPandas()
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    expected = {i: (max(ids), len(ids)) for ids in groups.values() for i in ids}
    assert {r.doc_id: (r.keep_id, r.group_size) for r in found.itertuples()} == expected
    assert found["kept"].sum() == len(groups)


def test_training_texts_stay_within_their_budget(spark):
    """Made-up insults; the long texts of all labels together are above the budget."""
    rows = [(i, "quiet harbor stone " * 40 + ("blarg" if i % 4 == 0 else "river"), "en") for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)], "doc_id long, toxic int")
    model, _ = train_toxicity(docs, labels, max_total_bytes=200_000)
    scores = score_toxicity(docs, model).toPandas()
    assert ((scores["score"] >= 0.5) == (scores["doc_id"] % 4 == 0)).mean() > 0.95
    nothing, thresholds = train_toxicity(docs, labels, max_total_bytes=10)
    assert thresholds == {None: 0.5} and (score_toxicity(docs, nothing).toPandas()["score"] < 0.5).all()


def test_ids_are_read_across_parts(spark, scratch):
    path = os.path.join(scratch, "store")
    docs = spark.createDataFrame([(i, "harbor stone " * (i % 9)) for i in range(400)], "doc_id long, text string")
    write_token_store(docs, path, tokenizer_json(), block_ids=50)
    rows = map_stored_documents(spark, path, "start long, ids binary", lambda d, s, i: (s, i.tobytes())).collect()
    ids = np.frombuffer(b"".join(bytes(r.ids) for r in sorted(rows, key=lambda r: r.start)), "<u4")
    for start, count in ((0, 5), (len(ids) - 5, 5), (len(ids) - 2, 9), (100, len(ids) // 2), (len(ids), 3), (7, 0)):
        assert (read_token_span(spark, path, start, count) == ids[start : start + count]).all()
