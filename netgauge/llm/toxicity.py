"""A small convolutional classifier for toxic texts, trained with numpy on labelled documents."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from netgauge.llm.tables import ship_package, stored
from netgauge.llm.words import mixed, text_groups, word_hashes
from netgauge.operators.joins import broadcast_if_small

# Bins of the scores' log-odds for each unit.
_BINS = 50


class ConvolutionalClassifier:
    """Hashed word embeddings, filters over one to three adjacent words, max pooling and a logistic output.

    A word's embedding is the sum of two table rows picked by two hashes, so a
    clean word rarely shares both with a toxic one. Whole texts are read: the
    pooling takes each filter's strongest response anywhere in a text.
    """

    WIDTHS = (1, 2, 3)

    def __init__(self, buckets: int = 1 << 17, size: int = 8, filters: int = 4, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.buckets = buckets
        self.embeddings = rng.normal(0, 0.01, (2 * buckets, size)).astype(np.float32)
        self.kernels = [rng.normal(0, 0.2, (w, size, filters)).astype(np.float32) for w in self.WIDTHS]
        for kernel in self.kernels:
            kernel[:, 0, :] = np.abs(kernel[:, 0, :]) + 0.3
        self.output = np.full(filters * len(self.WIDTHS), 0.5, np.float32)
        self.bias = np.float32(-2.0)

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """The two embedding rows of each word hash."""
        first = (hashes % np.uint64(self.buckets)).astype(np.int32)
        second = (mixed(hashes) % np.uint64(self.buckets)).astype(np.int32) + self.buckets
        return np.stack([first, second], axis=1)

    def _pooled(self, rows: np.ndarray, counts: np.ndarray, with_places: bool = False):
        """Strongest response of every filter in each text (at least 0), and where it was."""
        pad = max(self.WIDTHS) - 1
        starts = np.cumsum(counts + pad) - (counts + pad)  # each text is followed by empty positions
        total = int((counts + pad).sum())
        at = np.arange(len(rows)) + np.repeat(np.arange(len(counts)) * pad, counts)
        words = np.zeros((total + pad, self.embeddings.shape[1]), np.float32)
        words[at] = self.embeddings[rows[:, 0]] + self.embeddings[rows[:, 1]]
        pooled, places = [], []
        for kernel in self.kernels:
            response = sum(words[j : total + j] @ kernel[j] for j in range(len(kernel)))
            best = np.maximum.reduceat(response, starts, axis=0)
            pooled.append(best)
            if with_places:
                hits, filters = np.nonzero(response == np.repeat(best, counts + pad, axis=0))
                place = np.zeros(best.shape, np.int64)
                place[np.searchsorted(starts, hits, side="right") - 1, filters] = hits
                places.append(place)
        return np.maximum(np.hstack(pooled), 0), places, words, at

    def scores(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Probability of the toxic class for each text."""
        pooled = self._pooled(self.rows(hashes), counts)[0]
        return 1 / (1 + np.exp(-(pooled @ self.output + self.bias).astype(np.float64)))

    def fit(self, hashes: np.ndarray, counts: np.ndarray, labels: np.ndarray, epochs: int = 2, batch: int = 64) -> None:
        """Train on texts given as word hashes; embeddings start from how unevenly a word's texts are labelled."""
        rows, n = self.rows(hashes), len(counts)
        owner = np.repeat(np.arange(n), counts)
        share = labels.mean() if n else 0.0
        for side in (0, 1):
            bucket, text = np.divmod(np.unique(rows[:, side].astype(np.int64) * n + owner), n)
            seen = np.bincount(bucket, minlength=2 * self.buckets)
            toxic = np.bincount(bucket, labels[text], minlength=2 * self.buckets)
            excess = (toxic - share * seen) / np.sqrt(share * seen + 1)
            self.embeddings[seen > 0, 0] += (0.25 * excess[seen > 0]).clip(-1, 2)
        begins = np.cumsum(counts) - counts
        order = np.random.default_rng(11)
        squares = [np.full_like(p, 1e-6) for p in (self.embeddings, *self.kernels, self.output)]
        for epoch in range(epochs):
            rate = 0.05 / (1 + epoch)
            for picked in np.array_split(order.permutation(n), max(1, n // batch)):
                if len(picked):
                    chosen = np.concatenate([np.arange(b, b + c) for b, c in zip(begins[picked], counts[picked])])
                    self._step(rows[chosen.astype(np.int64)], counts[picked], labels[picked], rate, squares)

    def _step(self, rows, counts, labels, rate, squares) -> None:
        """One Adagrad step on the logistic loss of a batch."""
        pooled, places, words, at = self._pooled(rows, counts, with_places=True)
        error = (1 / (1 + np.exp(-(pooled @ self.output + self.bias))) - labels) / len(labels)
        back = error[:, None] * self.output * (pooled > 0)
        word_at = np.full(len(words), -1)
        word_at[at] = np.arange(len(at))
        filters = self.kernels[0].shape[2]
        changes, positions, gradients = [], [], []
        for k, (kernel, place) in enumerate(zip(self.kernels, places)):
            down = back[:, k * filters : (k + 1) * filters]
            changes.append(np.stack([np.einsum("nf,nfs->sf", down, words[place + j]) for j in range(len(kernel))]))
            for j in range(len(kernel)):
                positions.append((place + j).ravel())
                gradients.append((down[:, :, None] * kernel[j].T).reshape(-1, words.shape[1]))
        word, gradient = word_at[np.concatenate(positions)], np.concatenate(gradients)
        used, where = np.unique(rows[word[word >= 0]], return_inverse=True)
        summed = np.zeros((len(used), words.shape[1]), np.float32)
        np.add.at(summed, where.reshape(-1), np.repeat(gradient[word >= 0], 2, axis=0))
        squares[0][used] += summed**2
        self.embeddings[used] -= rate * summed / np.sqrt(squares[0][used])
        for value, change, square in zip((*self.kernels, self.output), (*changes, error @ pooled), squares[1:]):
            square += change**2
            value -= (0.1 * rate * change / np.sqrt(square)).astype(np.float32)
        self.bias -= np.float32(rate * error.sum())


def _best_threshold(bins: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """The score from which on rejecting gives the best F1; 0.5 when the labels cannot tell.

    ``toxic`` and ``clean`` count the texts of each bin of log-odds.
    """
    if toxic.sum() < 5 or not clean.sum():
        return 0.5
    order = np.argsort(-bins)
    bins, hits, taken = bins[order], np.cumsum(toxic[order]), np.cumsum((toxic + clean)[order])
    best = int(np.argmax(2 * hits / (taken + toxic.sum())))
    below = _score_at(bins[best + 1] + 1) if best + 1 < len(bins) else 0.0
    return float((_score_at(bins[best]) + below) / 2)


def _score_at(edge: float) -> float:
    """The score at the lower edge of a bin."""
    return 1 / (1 + np.exp(-edge / _BINS))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 4_800, max_bytes: int = 100_000,
    max_total_bytes: int = 64_000_000,
) -> tuple[ConvolutionalClassifier, dict[str | None, float]]:
    """A classifier and, by language, the score from which on a text counts as toxic.

    ``docs`` has doc_id, text and lang, ``labels`` doc_id and toxic (0 or 1). The
    classifier learns from at most ``max_rows`` labelled texts of at most
    ``max_bytes`` each and ``max_total_bytes`` together, out of four fifths of the
    labels. All other labelled texts are scored to place the thresholds. Languages with few toxic texts
    there take the threshold of all languages, kept under None. Rows without a
    label or text are left out; without any labelled rows of both classes nothing
    is learnt and every score stays low.
    """
    known = stored(labels.filter("toxic is not null").select("doc_id", "toxic").distinct(), "labels")
    picked = known.filter(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) != 4)
    picked = stored(picked.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows), "learnt-labels")
    texts, short = docs.select("doc_id", "text", "lang").filter("text is not null"), F.octet_length("text") <= max_bytes
    found = stored(texts.filter(short).join(F.broadcast(picked), "doc_id").select("doc_id", "text", "toxic"), "learnt-texts")
    # One row per picked document, in the order of picking.
    place = F.xxhash64("doc_id")
    sizes = found.groupBy(place.alias("place")).agg(F.sum(F.octet_length("text")).alias("size")).orderBy("place").collect()
    fits = [r.place for r, total in zip(sizes, accumulate(r["size"] for r in sizes)) if total <= max_total_bytes]
    last = fits[-1] if fits else -(1 << 63)
    rows = (
        found.filter(place <= last)
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("text", "ascending")])
    )
    model = ConvolutionalClassifier()
    truth = rows["toxic"].to_numpy().astype(np.float32)
    if len(set(truth.tolist())) < 2:
        return model, {None: 0.5}
    read = [word_hashes(rows["text"].slice(i, 500).to_pylist()) for i in range(0, len(rows), 500)]
    model.fit(*(np.concatenate(part) for part in zip(*read)), truth)

    learnt = F.broadcast(picked.filter(place <= last).select("doc_id").distinct().withColumn("learnt", F.lit(True)))
    others = texts.join(broadcast_if_small(known), "doc_id").join(learnt, "doc_id", "left").filter(F.col("learnt").isNull() | ~short)
    score = F.least(F.greatest("score", F.lit(1e-12)), F.lit(1 - 1e-12))
    counts = (
        score_toxicity(others.select("text", "lang", "toxic"), model)
        .groupBy("lang", F.floor(F.log(score / (1 - score)) * _BINS).alias("bin"))
        .agg(F.sum(F.col("toxic").cast("long")).alias("toxic"), F.count("*").alias("n"))
        .toPandas()
    )

    def cut(of: pd.DataFrame) -> float:
        of = of.groupby("bin", as_index=False)[["toxic", "n"]].sum()
        return _best_threshold(of["bin"].to_numpy(float), of["toxic"].to_numpy(float), (of["n"] - of["toxic"]).to_numpy(float))

    # Moved so that 0.5 is the best cut over all languages.
    best = float(np.clip(cut(counts), 1e-6, 1 - 1e-6))
    model.bias -= np.float32(np.log(best / (1 - best)))
    thresholds = {None: 0.5}
    for name, own in counts.groupby("lang"):
        value = cut(own) if own["toxic"].sum() >= 20 else best
        thresholds[name] = float(1 / (1 + (1 / max(value, 1e-12) - 1) * best / (1 - best))) if value != best else 0.5
    return model, thresholds


def score_toxicity(docs: DataFrame, model: ConvolutionalClassifier) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is toxic, from its words alone.

    Null and empty texts get the score of a text without toxic words. The
    column ``score`` replaces any of that name; all others are kept.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("score")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_groups(batch, "text"):
                scores = pa.array(shared.value.scores(*word_hashes(texts)))
                yield pa.RecordBatch.from_arrays([*rows.columns, scores], [*batch.schema.names, "score"])

    return kept.mapInArrow(scored, StructType([*kept.schema.fields, StructField("score", DoubleType())]))
