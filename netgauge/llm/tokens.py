"""Token ids of many texts, encoding each distinct word once per worker."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Words of one joined string are told apart by this character, which encodes to a single id of its own.
_MARK = "\x01"
# Letters whose lower case does not depend on their neighbours, and punctuation that may close a word.
_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
_CLOSING = ".,;:!?#$%&*"
_PLAIN = re.compile(f"([{_LETTERS}]+)([{_CLOSING}]*)").fullmatch


def tokenizer_json(path: str | None = None) -> str:
    """Content of a tokenizer file; the default is ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names.

    The driver reads it and ships the content with the job, so executors need no copy of the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


class TextEncoder:
    """Encodes texts to ids (little-endian unsigned 32-bit), special strings in a text being ordinary text.

    Tokenizers that drop white space encode every word on its own, so each
    distinct word of some texts is looked up once and its ids are remembered; at
    most ``max_words`` words are kept at a time. Other tokenizers encode whole texts.
    """

    def __init__(self, content: str, max_words: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = True
        self.vocab_size = self.tokenizer.get_vocab_size()
        self.max_words = max_words
        self.known: dict[str, bytes] = {}
        one, mark, two, both = self._encode(["Ab", _MARK, f"ab{_CLOSING}", f" Ab \n{_MARK} ab{_CLOSING}"])
        self.by_word = (
            len(mark) == 1 and [*one, *mark, *two] == both and self._encode(["ab", _CLOSING]) == [one, two[len(one):]]
        )
        self.mark = mark[0] if self.by_word else None
        self.lower_case = self._without_normalizer()

    def _without_normalizer(self) -> Tokenizer:
        """A tokenizer for lower-case letters: normalizing takes longer than encoding and often leaves them as they are."""
        upper = "".join(re.findall(f"[{_LETTERS}]", "".join(map(chr, range(0x250)))))
        lower, normalizer = upper.lower(), self.tokenizer.normalizer
        own_words = any(not t.special for t in self.tokenizer.get_added_tokens_decoder().values())
        if normalizer is None or own_words or {normalizer.normalize_str(x) for x in (upper, lower)} != {lower}:
            return self.tokenizer
        light = Tokenizer(self.tokenizer.model)
        light.pre_tokenizer = self.tokenizer.pre_tokenizer
        return light

    def _encode(self, texts: list[str], tokenizer: Tokenizer | None = None) -> list[list[int]]:
        return [e.ids for e in (tokenizer or self.tokenizer).encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """Ids of each text; a null or empty text has none. A few megabytes at a time look up fewest words."""
        if not isinstance(texts, pa.Array):
            texts = pa.array(texts, pa.large_string())
        texts = texts.cast(pa.large_string()).fill_null("")
        if not self.by_word:
            return [np.array(ids, "<u4").tobytes() for ids in self._encode(texts.to_pylist())]
        if len(self.known) > self.max_words:
            # Frequent words are met early, so the first half is the one worth keeping.
            self.known = dict(islice(self.known.items(), self.max_words // 2))
        split = pc.ascii_split_whitespace(texts)
        places = split.flatten().dictionary_encode()
        words = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.known.get, words))
        learnt = self._learn([w for w, i in zip(words, ids) if i is None])
        ids = pa.array([next(learnt) if i is None else i for i in ids], pa.large_binary())
        by_text = pa.ListArray.from_arrays(split.offsets, ids.take(places.indices))
        return pc.binary_join(by_text, pa.scalar(b"", pa.large_binary())).to_pylist()

    def _learn(self, words: list[str]) -> Iterator[bytes]:
        """Remember the ids of new words; case and closing punctuation are resolved from the plain word."""
        known = self.known
        parts = [(m[1].lower(), m[2]) if (m := _PLAIN(w)) else ("", w) for w in words]
        self._remember({plain for plain, _ in parts if plain not in known}, self.lower_case)
        self._remember({rest for _, rest in parts if rest not in known}, self.tokenizer)
        ids = [known[plain] + known[rest] if rest else known[plain] for plain, rest in parts]
        known.update(zip(words, ids))
        return iter(ids)

    def _remember(self, words: set[str], tokenizer: Tokenizer) -> None:
        """Encode words that are not known yet, many in one string."""
        marked = [w for w in words if _MARK in w]
        plain = list(words.difference(marked))
        joined = [f" {_MARK} ".join(plain[i : i + 100]) + f" {_MARK}" for i in range(0, len(plain), 100)]
        if joined:
            ids = np.concatenate([np.array(e, "<u4") for e in self._encode(joined, tokenizer)])
            data, start = ids.tobytes(), 0
            for word, end in zip(plain, (np.flatnonzero(ids == self.mark) * 4).tolist(), strict=True):
                self.known[word] = data[start:end]
                start = end + 4
        for word in marked:
            self.known[word] = np.array(self._encode([word])[0], "<u4").tobytes()


@functools.lru_cache(maxsize=2)
def text_encoder(content: str, max_words: int = 1_000_000) -> TextEncoder:
    """The worker's encoder for a tokenizer, kept between tasks."""
    return TextEncoder(content, max_words)
