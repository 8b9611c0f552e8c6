"""Hashes of all words of many texts at once, computed on their bytes with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
# Letters and digits of ASCII and every byte of other characters belong to words.
_IN_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of unsigned 64-bit integers (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n + 1, factor, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts in order, and the number of words of each text.

    Words are runs of letters and digits; equal words have equal hashes. A null
    text has no words.
    """
    encoded = [(t or "").lower().encode("utf-8", "surrogatepass") + b" " for t in texts]
    data = np.frombuffer(b" " + b"".join(encoded), np.uint8)
    inside = _IN_WORD[data]
    change = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = change[::2], change[1::2]
    # A word's hash is its part of a running polynomial, moved back to position 0.
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_FACTOR, len(data) - 1), out=running[1:])
    hashes = mixed((running[ends] - running[starts]) * _powers(_INVERSE, len(data))[starts])
    bounds = np.cumsum([1, *map(len, encoded)])
    return hashes, np.diff(np.searchsorted(starts, bounds))


def text_groups(batch: pa.RecordBatch, column: str, max_chars: int = 500_000) -> Iterator[tuple[pa.RecordBatch, list]]:
    """A batch in runs of rows with at most ``max_chars`` characters in ``column``, each with that column's texts.

    A longer text is a run of its own. Only a few hundred texts are turned into
    Python strings at a time.
    """
    for i in range(0, batch.num_rows, 200):
        texts = batch[column].slice(i, 200).to_pylist()
        start, held = 0, 0
        for j, text in enumerate([*texts, None]):
            n = len(text or "")
            if j == len(texts) or (held and held + n > max_chars):
                yield batch.slice(i + start, j - start), texts[start:j]
                start, held = j, 0
            held += n + 1
