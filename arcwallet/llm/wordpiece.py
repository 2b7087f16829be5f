"""Token ids of whole texts from a public ``tokenizers`` file, one encoding per distinct word.

The tokenizer files meant here drop white space and never join text across it,
so the ids of a text are the ids of its words in order.  Corpora repeat most of
their words; each distinct word is encoded once per stage and Python worker and texts are
put together from the cached ids with array operations.  Words made of letters
and trailing punctuation are cached by their lower-case letters, so "Word",
"word" and "word," share one encoding.
"""

from __future__ import annotations

import os
import string
from itertools import chain
from unicodedata import is_normalized

import numpy as np

from arcwallet.llm.hashindex import HashIndex
from arcwallet.llm.tables import KEPT
from arcwallet.llm.words import find_words

CACHE_WORDS = 1_500_000

_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_OTHER = [b for b in range(256) if b not in set(_PRINTABLE)]
#: Byte-level vocabularies write each byte as one visible character: printable
#: ones as themselves, the others as the characters from 256 on.
_BYTE_CHARS = {b: chr(b) for b in _PRINTABLE} | {b: chr(256 + i) for i, b in enumerate(_OTHER)}
_JOINED = _BYTE_CHARS | {32: " "}


class WordEncoder:
    """Encodes slices of texts; keeps the ids of words seen before in this process.

    A cached word is at most two *pieces*: its lower-case letters and the
    punctuation after them, or else the word as it stands.
    """

    def __init__(self, content: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.whole = Tokenizer.from_str(content)
        self.letters = Tokenizer(self.whole.model)   # the merges alone, for text that is prepared already
        self.letters.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self._clear()

    def _clear(self) -> None:
        self.words = HashIndex()                     # word hash -> row of parts
        self.parts = np.zeros((0, 2), np.int64)      # pieces of a word
        self.pieces: dict[str, int] = {"": 0}
        self.begin = np.zeros(1, np.int64)           # where a piece's ids begin
        self.count = np.zeros(1, np.int64)           # and how many they are
        self.ids = np.zeros(0, np.uint32)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all documents of a slice, one after another, and each document's range."""
        w = find_words(data, offsets)
        row = self.words.get(w.hashes)
        new = np.flatnonzero(row < 0)
        if len(new):
            if self.words.size > CACHE_WORDS:
                self._clear()
                new = np.arange(len(w.hashes))
            fresh, at = np.unique(w.hashes[new], return_index=True)
            at = new[at]
            raw = data.tobytes()
            self._add(fresh, [raw[a:b].decode("utf-8", "replace") for a, b in
                              zip(w.starts[at].tolist(), w.ends[at].tolist(), strict=True)])
            row[new] = self.words.get(w.hashes[new])
        pieces = self.parts[row].ravel()
        begin, count = self.begin[pieces], self.count[pieces]
        upto = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.repeat(begin - upto[:-1], count) + np.arange(upto[-1])]
        return ids, upto[2 * w.first]

    def _add(self, hashes: np.ndarray, words: list[str]) -> None:
        pieces = self.pieces
        easy: list[str] = []
        hard: list[str] = []
        parts: list[int] = []

        def number(piece: str, todo: list[str]) -> int:
            """Pieces that are new get numbers below 0 until it is known how many are easy."""
            found = pieces.get(piece)
            if found is None:
                todo.append(piece)
                found = pieces[piece] = -2 * len(todo) + (todo is hard)
            return found

        for word in words:
            stem = word.rstrip(string.punctuation)
            low = stem.lower()
            if low.isalpha() and (low.isascii() or "Σ" not in stem and is_normalized("NFC", low)):
                parts.append(number(low, easy))
                parts.append(number(word[len(stem):], hard) if len(stem) < len(word) else 0)
            else:
                parts += number(word, hard), 0
        base = len(self.begin)
        pieces.update(zip(easy, range(base, base + len(easy)), strict=True))
        pieces.update(zip(hard, range(base + len(easy), base + len(easy) + len(hard)), strict=True))
        p = np.array(parts, np.int64)
        p = np.where(p >= 0, p, np.where(p % 2 == 0, base - p // 2 - 1, base + len(easy) - (p - 1) // 2 - 1))
        sizes, ids = [], []
        for lo in range(0, len(easy), 4096):
            some = easy[lo:lo + 4096]
            e = self.letters.encode(" ".join(some).encode().decode("latin-1").translate(_JOINED), add_special_tokens=False)
            ids.append(np.array(e.ids, np.uint32))
            sizes.append(np.bincount(np.array(e.word_ids, np.int64), minlength=len(some)))
        found = [e.ids for e in self.whole.encode_batch_fast(hard, add_special_tokens=False)]
        sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
        ids.append(np.fromiter(chain.from_iterable(found), np.uint32, int(sizes[-1].sum())))
        count = np.concatenate(sizes)
        self.begin = np.concatenate([self.begin, np.cumsum(count) - count + len(self.ids)])
        self.count = np.concatenate([self.count, count])
        self.ids = np.concatenate([self.ids, *ids])
        self.words.add(hashes, np.arange(len(words)) + len(self.parts))
        self.parts = np.concatenate([self.parts, p.reshape(-1, 2)])


def encoder(content: str) -> WordEncoder:
    """The encoder for a tokenizer file's content, kept with its words for the next tasks of the stage."""
    key = hash(content)
    found = KEPT.get("encoder")
    if found is None or found[0] != key:
        found = KEPT["encoder"] = key, WordEncoder(content)
    return found[1]
