"""Periodic runs: stretches of a text that repeat the same words at least three times in a row.

A run with period q holds, for the largest power of two not above q, an aligned
block of that many words which occurs again q words later. So at each dyadic
scale every block is searched in the words after it: the squared differences
between the block and each of its later positions are a convolution, computed
exactly with number-theoretic transforms modulo a prime. A sum of zero names a
distance at which the block may recur; comparing the words themselves from there
in both directions gives the whole stretch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from netgauge.llm.tables import ship_package
from netgauge.llm.words import mixed, text_groups

PRIME, GENERATOR = 65_537, 3  # 2**16 + 1, so transforms of up to 2**16 values exist
LONGEST_BLOCK = 1 << 15
SHORTEST_BLOCK = 8
SHORTEST_RUN = 24
REPEATS = 3
_RUNS = "runs array<struct<start:long,length:long,period:long>>, collapsed string"


def _reduced(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime, in place, as values around 0. Exact below 2**53."""
    x -= np.rint(x * (1 / PRIME)) * PRIME
    return x


@cache
def _roots(rows: int, columns: int, size: int, sign: int) -> np.ndarray:
    """``w**(row * column)`` for a root of unity ``w`` of order ``size``."""
    powers = [1]
    for _ in range(size - 1):
        powers.append(powers[-1] * pow(GENERATOR, (PRIME - 1) // size, PRIME) % PRIME)
    exponents = sign * np.outer(np.arange(rows), np.arange(columns)) % size
    return _reduced(np.array(powers, float)[exponents])


def _split(size: int) -> int:
    return 1 << min(6, (size.bit_length() - 1) // 2)


def transform(x: np.ndarray, sign: int = 1) -> np.ndarray:
    """The number-theoretic transform of each row, in an order that ``inverse`` and other transforms share.

    Sizes are powers of two. Long rows are transformed as a matrix: columns,
    twiddle factors, then rows.
    """
    count, size = x.shape
    if size <= 128:
        return _reduced(x @ _roots(size, size, size, sign))
    a = _split(size)
    columns = _reduced(_roots(a, a, a, sign) @ x.reshape(count, a, size // a))
    columns *= _roots(a, size // a, size, sign)
    return transform(_reduced(columns).reshape(count * a, size // a), sign).reshape(count, size)


def inverse(x: np.ndarray) -> np.ndarray:
    """The rows whose ``transform`` is ``x``, times their length."""
    count, size = x.shape
    if size <= 128:
        return _reduced(x @ _roots(size, size, size, -1))
    a = _split(size)
    columns = inverse(x.reshape(count * a, size // a)).reshape(count, a, size // a)
    columns *= _roots(a, size // a, size, -1)
    return _reduced(_roots(a, a, a, -1) @ _reduced(columns)).reshape(count, size)


def matching_shifts(values: np.ndarray, starts: np.ndarray, length: int, offset: int) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks of ``length`` values recur ``offset`` to ``offset + length - 1`` places after themselves.

    ``values`` are residues around 0. Returns the starts and distances with a
    sum of squared differences of zero modulo the prime. None that truly
    matches is missing; a few others may be among them.
    """
    size = 2 * length
    ends = np.concatenate([[0], np.cumsum(_reduced(values * values).astype(np.int64))])
    windows = np.lib.stride_tricks.sliding_window_view(values, size)
    step, scale = max(1, (1 << 19) // size), pow(size, -1, PRIME)
    scale -= PRIME if scale > PRIME // 2 else 0
    found = []
    for i in range(0, len(starts), step):
        at = starts[i : i + step]
        block = windows[at].copy()
        block[:, length:] = 0
        # The block's transform with the inverse root turns the product into a correlation.
        products = _reduced(transform(block, -1) * transform(windows[at + offset]))
        shared = _reduced(inverse(products)[:, :length] * scale)
        later = at[:, None] + offset + np.arange(length)
        squares = (ends[at + length] - ends[at])[:, None] + ends[later + length] - ends[later]
        row, shift = np.nonzero(_reduced(squares - 2 * shared) == 0)
        found.append((at[row], shift + offset))
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values are equal."""
    done, step = 0, 64
    while done < len(b):
        unequal = np.flatnonzero(a[done : min(done + step, len(b))] != b[done : done + step])
        if len(unequal):
            return done + int(unequal[0])
        done, step = min(done + step, len(b)), step * 4
    return done


def _periodic_stretches(words: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, end, period) of texts that stand in ``words`` one after another, each closed by a value of its own."""
    longest = int(lengths.max(initial=0))
    values = mixed(np.arange(int(words.max(initial=0)) + 1, dtype=np.uint64))[words] % np.uint64(PRIME)
    values = _reduced(np.concatenate([values.astype(float), np.zeros(4 * max(longest, SHORTEST_BLOCK))]))
    runs: list[tuple[int, int, int]] = []
    scale = SHORTEST_BLOCK
    while REPEATS * scale <= max(longest, SHORTEST_RUN):
        base, block = scale == SHORTEST_BLOCK, min(scale, LONGEST_BLOCK)
        nearest = 1 if base else scale
        # Blocks start at multiples of the scale in texts that can hold such a run.
        long = np.flatnonzero(lengths >= max(SHORTEST_RUN, REPEATS * nearest))
        counts = (lengths[long] - nearest - block) // scale + 1
        starts = np.repeat(begins[long] - scale * (np.cumsum(counts) - counts), counts) + scale * np.arange(counts.sum())
        offsets = range(0 if base else scale, 2 * scale, block)
        hits = [matching_shifts(values, starts, block, offset) for offset in offsets]
        at, distance = (np.concatenate(part) for part in zip(*hits))
        _join_hits(words, at[distance > 0], distance[distance > 0], block, runs)
        scale *= 2
    return runs


def _join_hits(words: np.ndarray, at: np.ndarray, distance: np.ndarray, block: int, runs: list[tuple[int, int, int]]) -> None:
    """Extend each hit to its whole stretch and add those that are runs to ``runs``; each stretch is compared once."""
    order = np.lexsort((at, distance))
    at, distance, open_ = at[order], distance[order], np.ones(len(order), bool)

    def close(start: int, end: int, period: int) -> None:
        # Here every multiple of the period matches too and adds nothing.
        open_[(at >= start) & (at + distance + block <= end) & (distance % period == 0)] = False

    if len(at):
        for start, end, period in runs:
            if end - start > distance[0] + block:
                close(start, end, period)
    for i in range(len(at)):
        if not open_[i]:
            continue
        s, d = int(at[i]), int(distance[i])
        ahead = _agreement(words[s:], words[s + d :])
        if ahead < block:
            continue
        behind = _agreement(words[:s][::-1], words[d : s + d][::-1])
        start, end = s - behind, s + ahead + d
        close(start, end, d)
        if end - start >= max(SHORTEST_RUN, REPEATS * d):
            runs.append((start, end, d))


def runs_of_texts(texts: list[str | None]) -> list[tuple[list[dict[str, int]], str]]:
    """For each text its runs, by start and period, and the text without their repetitions."""
    ids: dict[bytes, int] = {}
    split = [(text or "").encode("utf-8", "surrogatepass").split() for text in texts]
    numbered = [np.array([ids.setdefault(w, len(ids)) for w in words], np.int64) for words in split]
    lengths = np.array([len(words) for words in split], np.int64)
    begins = np.cumsum(lengths + 1) - lengths - 1
    stream = np.concatenate([part for i, words in enumerate(numbered) for part in (words, [len(ids) + i])]).astype(np.int64)
    found: list[list[dict[str, int]]] = [[] for _ in texts]
    for start, end, period in sorted(_periodic_stretches(stream, begins, lengths), key=lambda run: (run[0], run[2])):
        text = int(np.searchsorted(begins, start, side="right")) - 1
        found[text].append({"start": start - int(begins[text]), "length": end - start, "period": period})
    out = []
    for runs, words in zip(found, split):
        if runs:
            kept = np.ones(len(words), bool)
            for run in runs:
                kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
            words = [words[i] for i in np.flatnonzero(kept)]
        out.append((runs, b" ".join(words).decode("utf-8", "surrogatepass")))
    return out


def find_runs(docs: DataFrame) -> DataFrame:
    """doc_id, ``runs`` (start, length, period, in words) and the ``collapsed`` text of every document.

    Words are divided by ASCII white space. A run is a longest stretch of at
    least 24 words that repeats its first ``period`` words three times or more,
    and that no shorter period explains. The collapsed text keeps the first
    period of each run, with one space between words. Null and empty texts have
    no runs and collapse to an empty text. Repeated rows each keep their own
    row, and other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for batch in batches:
            for rows, texts in text_groups(batch, "text"):
                runs, collapsed = zip(*runs_of_texts(texts))
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array(runs, kind), pa.array(collapsed, pa.string())], ["doc_id", "runs", "collapsed"]
                )

    rows = docs.selectExpr("cast(doc_id AS long) AS doc_id", "text")
    return rows.mapInArrow(search, f"doc_id long, {_RUNS}")
